"""User-facing exceptions for problems with a job's input or output."""


class InputError(Exception):
    """A job's input is invalid or unusable."""


class MissingInputError(InputError):
    """An input path does not exist or contains no committed data."""


class SchemaMismatchError(InputError):
    """Required input columns are missing or have the wrong data types."""


class ConcurrentWriteError(Exception):
    """Another job published to the same output while this one was writing."""
