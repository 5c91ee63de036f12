"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

A documents DataFrame has an integer ``doc_id`` and a string ``text``. Unless an operator states otherwise, null text
is treated as empty, texts are never truncated, other columns pass through, an output column overwrites an input
column of the same name, and empty input produces empty output. A *word* is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""
