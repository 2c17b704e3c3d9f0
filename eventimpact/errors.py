"""Exceptions that callers may want to handle."""


class EventImpactError(Exception):
    """Base class for this package's exceptions."""


class InvalidArgumentError(EventImpactError, ValueError):
    """An argument is invalid, such as an unknown load mode."""


class MissingTableError(EventImpactError):
    """A required table is missing from the data directory or the store."""


class RejectedRowsError(EventImpactError):
    """Rows failed type conversion in strict mode."""


class UnknownTeamError(EventImpactError):
    """A team id without a display name was found in strict mode."""


class ConcurrentUpdateError(EventImpactError):
    """Another job committed to the store while this one was writing."""


class StoreMismatchError(EventImpactError):
    """Continuing with this store would lose or duplicate rows."""


class MissingSharedDirectoryError(EventImpactError):
    """A cluster session is not configured with a directory accessible to all executors."""


class NotConvergedError(EventImpactError):
    """An iterative fit did not converge within its iteration limit."""
