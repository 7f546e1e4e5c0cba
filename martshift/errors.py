"""Exceptions that callers are expected to handle."""


class MartshiftError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SourceError(MartshiftError):
    """An input folder, table or column is missing or does not match its declared schema."""


class BuildError(MartshiftError):
    """A named model could not be built."""
