"""Exceptions that callers may want to handle."""


class DeskclockError(Exception):
    """Base class for job failures; the message describes the cause."""


class MissingInputError(DeskclockError):
    """A required table, column or stored layer does not exist."""


class RejectedRecordsError(DeskclockError):
    """A strict load encountered invalid records."""


class UnsafeOutputError(DeskclockError):
    """Writing to an output location would overwrite an input or files the job does not own."""


class LayerFailedError(DeskclockError):
    """A layer of a full refresh failed; ``layer`` is the one to resume from."""

    def __init__(self, layer: str):
        super().__init__(f"layer '{layer}' failed; fix the cause and resume from it")
        self.layer = layer


class ConcurrentCommitError(DeskclockError):
    """Another writer committed to the same table store first."""


class NotConvergedError(DeskclockError):
    """An iterative computation did not converge to within its tolerance."""
