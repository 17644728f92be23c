"""Exceptions for invalid job inputs. The CLI logs them as a single line and exits with a non-zero status."""


class JobError(Exception):
    """Base class for failures caused by a job's inputs."""


class MissingColumnsError(JobError):
    """An input is missing required columns."""


class EmptyInputError(JobError):
    """A load received no rows, which suggests a broken upstream feed."""


class NothingToLearnError(JobError):
    """There are too few usable rows to fit a model."""


class ModelNotFoundError(JobError):
    """No model version matches the requested stage or version number."""


class ChecksFailedError(JobError):
    """An Error-level data quality check failed."""
