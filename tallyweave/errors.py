"""Exceptions that abort a job."""


class LedgerError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class SchemaError(LedgerError):
    """A declared column is missing from an input or has the wrong type."""


class MissingTableError(LedgerError):
    """A required table does not exist or was only partially written."""


class AuditError(LedgerError):
    """Data failed a check that it must pass before it is stored or reported."""


class ConfigurationError(LedgerError):
    """The session or the arguments do not allow the job to run safely."""


class ConvergenceError(LedgerError):
    """A model failed to converge to a result that satisfies its guarantees."""
