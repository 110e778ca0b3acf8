"""JSON serialization of settings, so that another process can resume a sync."""

from dataclasses import fields
from typing import Any, ClassVar


class Setting:
    """Base class for the dataclasses that make up a sync definition.

    Fields may hold strings, numbers, None, tuples, dictionaries and other settings. Custom subclasses
    are also serializable, provided their module is imported before the definition is deserialized.
    """

    _types: ClassVar[dict[str, type["Setting"]]] = {}

    def __init_subclass__(cls, **kwargs):
        super().__init_subclass__(**kwargs)
        Setting._types[cls.__name__] = cls


def to_record(value: Any) -> Any:
    """Serialize a setting to JSON-compatible values, with its class name under ``"@type"``."""
    if isinstance(value, Setting):
        values = {field.name: getattr(value, field.name) for field in fields(value)}
        return {"@type": type(value).__name__, **to_record(values)}
    if isinstance(value, dict):
        return {key: to_record(item) for key, item in value.items()}
    if isinstance(value, tuple | list):
        return [to_record(item) for item in value]
    return value


def from_record(record: Any) -> Any:
    """Deserialize a record produced by :func:`to_record`."""
    if isinstance(record, list):
        return tuple(from_record(item) for item in record)
    if not isinstance(record, dict):
        return record
    values = {key: from_record(item) for key, item in record.items() if key != "@type"}
    if "@type" not in record:
        return values
    if record["@type"] not in Setting._types:
        raise ValueError(
            f"unknown setting {record['@type']!r}; import the module that defines it"
        )
    return Setting._types[record["@type"]](**values)
