"""Exceptions that callers can handle."""


class PlotlexError(Exception):
    """Base class for errors raised explicitly by this package."""


class MissingInputError(PlotlexError):
    """An input file or directory does not exist."""


class MalformedInputError(PlotlexError):
    """The input contains lines that cannot be parsed, and strict mode is enabled."""


class UnsafeOutputError(PlotlexError):
    """Writing to this path would overwrite or corrupt data other than a previous output."""


class NoSharedFolderError(PlotlexError):
    """No shared directory for intermediate results is configured on the cluster."""
