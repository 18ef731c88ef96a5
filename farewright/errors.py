"""Exception types that callers may want to handle separately."""


class MissingColumnError(KeyError):
    """A table is missing a required column."""


class BadInputError(ValueError):
    """The input is empty, unreadable, or contains values that are invalid for any model."""


class NotConvergedError(RuntimeError):
    """An iterative fit failed to converge."""


class VersionExistsError(FileExistsError):
    """A save would overwrite an existing version."""


class NotStoredError(FileNotFoundError):
    """A table, model or report was never saved, or its write was interrupted."""
