"""Exceptions that callers are expected to handle."""


class AirledgerError(Exception):
    """Base class for all airledger exceptions."""


class MissingSnapshotError(AirledgerError):
    """The snapshot for a required date was never scraped or stored."""


class UnknownGroupError(AirledgerError):
    """A requested group has no competition aliases."""


class UnknownBatchError(AirledgerError):
    """The batch of links being fetched or acknowledged is not in the manifest."""


class BadDateError(AirledgerError):
    """A tracked listing has an unparseable date heading or time in strict mode."""


class SchemaError(AirledgerError):
    """An input table is missing, lacks a column or has a column of the wrong type."""


class WriteConflictError(AirledgerError):
    """The write target already exists, for example because a concurrent run created it."""
