"""End-to-end jobs: each reads its input, composes operators and models, and publishes results."""
