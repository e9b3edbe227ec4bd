"""Exceptions that callers can catch and handle."""


class CartcastError(Exception):
    """Base class for all cartcast exceptions."""


class InputError(CartcastError):
    """Raised when an input is missing, empty or malformed."""


class ConcurrentCommitError(CartcastError):
    """Raised when another job committed to the same store first."""


class QualityGateError(CartcastError):
    """Raised on an attempt to promote a model that failed the quality gate."""
