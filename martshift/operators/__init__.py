"""Domain-agnostic DataFrame operators: cutoffs, skew-aware joins and windows, comparison, and clustering."""
