"""Exceptions for expected job failures, each with the error code written to the audit log."""


class LedgerflowError(ValueError):
    """Base error for requests that cannot be processed with the given arguments or data."""

    code = "REFUSED"


class UnknownKpiError(LedgerflowError):
    """The KPI is not one of the four balance types."""

    code = "UNKNOWN_KPI"


class UnknownPeriodError(LedgerflowError):
    """The label is not one of the debt report's comparison periods."""

    code = "UNKNOWN_PERIOD"


class NoBenchmarkError(LedgerflowError):
    """No employee currently holds the benchmark job used for salary indexation."""

    code = "NO_BENCHMARK"


class SchemaMismatchError(LedgerflowError):
    """A dataset's fields do not match the target schema."""

    code = "SHAPE_MISMATCH"


class ConcurrentTableUpdateError(LedgerflowError):
    """Another job updated the table after the stream was initialized from it."""

    code = "TABLE_MOVED_ON"
