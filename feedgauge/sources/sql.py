"""Ad hoc SQL queries over the warehouse, with named parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from feedgauge.sources.scratch import unique_name
from feedgauge.sources.warehouse import UnknownTableError, Warehouse


class MissingParameterError(ValueError):
    """Raised when a statement references an unbound parameter."""


def run_sql(
    warehouse: Warehouse,
    statement: str,
    tables: Mapping[str, str] | None = None,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement with ``:name`` parameters.

    ``tables`` maps parameters to warehouse table names, referenced as ``IDENTIFIER(:name)``.
    ``values`` maps parameters to dates, numbers, strings or lists of them. Spark binds both,
    which prevents SQL injection through parameters.
    """
    spark = warehouse.spark
    input_dfs = {
        parameter: warehouse.table(name) for parameter, name in (tables or {}).items()
    }
    view_names = {parameter: unique_name(tables[parameter]) for parameter in input_dfs}
    try:
        for parameter, view_name in view_names.items():
            input_dfs[parameter].createTempView(view_name)
        return spark.sql(statement, {**(values or {}), **view_names})
    except AnalysisException as error:
        details = error.getMessageParameters() or {}
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise MissingParameterError(
                f"no value for parameter :{details['name']}"
            ) from error
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            raise UnknownTableError(
                f"unknown table {details['relationName']}"
            ) from error
        raise
    finally:
        for view_name in view_names.values():
            spark.catalog.dropTempView(view_name)
