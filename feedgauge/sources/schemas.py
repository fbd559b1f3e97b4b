"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


FEED = _build_schema(
    user_id=LongType(),
    post_id=LongType(),
    action=StringType(),
    time=TimestampNTZType(),
    gender=IntegerType(),
    age=IntegerType(),
    os=StringType(),
    country=StringType(),
    source=StringType(),
    exp_group=IntegerType(),
    loaded_at=TimestampNTZType(),
)

MESSAGES = _build_schema(
    user_id=LongType(),
    receiver_id=LongType(),
    time=TimestampNTZType(),
    gender=IntegerType(),
    age=IntegerType(),
    os=StringType(),
    loaded_at=TimestampNTZType(),
)

EXPORT = _build_schema(line_id=LongType(), line=StringType())

EXPOSURES = _build_schema(
    user_id=LongType(), feature=StringType(), exposed_at=TimestampNTZType()
)

EXPERIMENTS = _build_schema(
    experiment_id=LongType(),
    title=StringType(),
    control_group=IntegerType(),
    treatment_group=IntegerType(),
    start_date=DateType(),
    end_date=DateType(),
)

TABLES = {
    "feed_actions": FEED,
    "message_actions": MESSAGES,
    "feed_export": EXPORT,
    "message_export": EXPORT,
    "feature_exposures": EXPOSURES,
    "experiments": EXPERIMENTS,
}


def event_columns(log_schema: StructType) -> list[str]:
    """Return the event payload columns, which are identical across redeliveries of an event."""
    return [name for name in log_schema.names if name != "loaded_at"]


def check_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
