"""Exceptions raised by this library."""


class InputError(ValueError):
    """A path, table, feed or model is invalid for the requested job."""


class ConvergenceError(RuntimeError):
    """An iterative fit failed to converge and has no usable result."""
