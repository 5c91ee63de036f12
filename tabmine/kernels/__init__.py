"""NumPy routines that a task applies to one bounded block of rows."""
