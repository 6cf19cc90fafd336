"""Query plan utilities shared by the operators: skew-aware joins, distributed ordering, checkpoints, read-only SQL."""
