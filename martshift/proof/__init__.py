"""Validation that the migration preserves all results and that the parity checks detect regressions."""
