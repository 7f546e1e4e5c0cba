"""Helpers for building test feeds and computing expected results without Spark."""
