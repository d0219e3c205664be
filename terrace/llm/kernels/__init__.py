"""Array routines that the operators run inside tasks, on one bounded batch at a time."""
