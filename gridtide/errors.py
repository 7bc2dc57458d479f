"""Exceptions raised by Gridtide jobs."""


class GridtideError(Exception):
    """Base class for all Gridtide exceptions."""


class MissingInputError(GridtideError):
    """A required file, table, column, map or model is missing or empty."""


class DataQualityError(GridtideError):
    """A result failed a data quality check and was not published."""


class UntrainableError(GridtideError):
    """The training data is missing one of the two label classes."""
