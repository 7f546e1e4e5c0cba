"""Intermediate models between staging and the marts, grouped by subject area. Each is built from a ``Warehouse``."""
