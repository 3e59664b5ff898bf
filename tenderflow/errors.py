"""Exceptions for user-correctable errors."""


class InputError(Exception):
    """Raised when an input, parameter or setting is missing or invalid."""


class NoOpportunitiesError(InputError):
    """Raised when a data directory has no opportunities to search."""
