"""Array routines that tasks apply to one block of texts at a time."""
