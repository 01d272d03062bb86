"""Exception for job failures that require user action."""


class JobError(Exception):
    """Raised when a job cannot continue; the message describes what is missing or invalid."""
