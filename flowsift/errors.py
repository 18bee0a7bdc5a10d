"""Exceptions for job failures that the user can act on."""


class FlowsiftError(Exception):
    """Base class for all errors this package raises explicitly."""


class MissingInputError(FlowsiftError, FileNotFoundError):
    """A table, a model or the output of an upstream stage does not exist."""


class MissingFeatureError(FlowsiftError, ValueError):
    """The input is missing a column that a model requires."""


class LabelError(FlowsiftError, ValueError):
    """Labels are unknown, missing or still corrupt."""


class InsufficientFlowsError(FlowsiftError, ValueError):
    """There are too few flows for the requested operation."""


class SizeLimitError(FlowsiftError, ValueError):
    """An object that must fit in a single process, such as a model or a class list, is too large."""
