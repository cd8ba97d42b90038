"""Small NumPy routines that a task applies to one Arrow batch or one bounded block of rows."""
