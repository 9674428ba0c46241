"""Errors that an operator can act on. The CLI prints them without a stack trace."""


class GarimpoError(Exception):
    """Base class for errors raised explicitly by this library."""


class MissingInputError(GarimpoError, FileNotFoundError):
    """An input table or upstream stage output is missing or incomplete."""


class ConfigurationError(GarimpoError, ValueError):
    """A rule, argument or session setting is invalid."""
