"""Parsing and validation of event logs exported as tab-separated text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType

from feedgauge.sources import schemas

NULL_MARKER = "\\N"

# Casts alone are too lenient: they accept whitespace, a plus sign and timestamps without seconds.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_MIN_YEAR = "1970"


@dataclass(frozen=True)
class ExportFormat:
    """The log schema, required fields and allowed values of a text export."""

    log: StructType
    required: tuple[str, ...]
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The field names of an exported line, in order."""
        return schemas.event_columns(self.log)


FEED_EXPORT = ExportFormat(
    schemas.FEED,
    required=("user_id", "action", "time"),
    choices={"action": ("view", "like")},
)
MESSAGE_EXPORT = ExportFormat(schemas.MESSAGES, required=("user_id", "time"))


def parse_export(lines_df: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Parse each line into typed columns and add a ``reject_reason``.

    The reason is ``fields`` if the field count is wrong, otherwise the name of the first invalid
    field, or null for a valid line. The typed columns are only meaningful for valid lines.
    """
    # Splitting inside a generator keeps the optimizer from repeating the split for every field.
    parts = F.explode(F.array(F.split("line", "\t"))).alias("parts")
    raw_fields = {
        name: F.get("parts", position)
        for position, name in enumerate(export_format.columns)
    }
    parsed_df = lines_df.select("line_id", "line", parts).withColumns(
        {
            name: _parse_field(raw_fields[name], name, export_format)
            for name in export_format.columns
        }
    )

    reason = F.when(
        ~F.array_size("parts").eqNullSafe(len(export_format.columns)), "fields"
    )
    for name in export_format.columns:
        is_invalid = F.col(name).isNull()
        if name not in export_format.required:
            is_invalid &= raw_fields[name] != NULL_MARKER
        reason = reason.when(is_invalid, name)
    return parsed_df.select(
        "line_id", "line", *export_format.columns, reason.alias("reject_reason")
    )


def _parse_field(raw_value: Column, name: str, export_format: ExportFormat) -> Column:
    """Cast a field to its declared type, returning null for the null marker or an invalid value."""
    data_type = export_format.log[name].dataType
    if isinstance(data_type, IntegralType):
        is_well_formed = raw_value.rlike(_INTEGER_PATTERN)
    elif isinstance(data_type, TimestampNTZType):
        is_well_formed = raw_value.rlike(_TIMESTAMP_PATTERN) & (raw_value >= _MIN_YEAR)
    elif name in export_format.choices:
        is_well_formed = raw_value.isin(*export_format.choices[name])
    else:
        is_well_formed = raw_value != NULL_MARKER
    return F.when(is_well_formed, raw_value.try_cast(data_type))
