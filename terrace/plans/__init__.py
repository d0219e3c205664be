"""Feed jobs, implemented as sequences of table writes that are safe to interrupt and rerun."""
