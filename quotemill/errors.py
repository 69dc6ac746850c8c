"""Exceptions that abort a job with a user-facing message."""


class LakeError(Exception):
    """Base class for the library's exceptions."""


class EmptyInputError(LakeError):
    """A job has no input, which usually means that an upstream stage didn't run."""


class MissingColumnsError(LakeError):
    """A required column is missing from an entire source, which usually means that its format changed."""


class ModelError(LakeError):
    """No model is stored, or the stored model is incompatible with the features."""


class RequestError(LakeError):
    """A page request has a parameter outside its allowed range."""


class WriteConflictError(LakeError):
    """A write exhausted its retries because concurrent writers kept modifying the table."""
