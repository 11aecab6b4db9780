"""Exceptions raised when a job cannot run or commit."""


class JobError(Exception):
    """Base class for deliberate job aborts, which leave the warehouse unchanged."""


class NotReadyError(JobError):
    """Raised when the required input data is not available."""


class DataError(JobError):
    """Raised when the data violates a validation rule that the job enforces."""


class ConflictError(JobError):
    """Raised when a concurrent writer modified a table that this job read or wrote."""
