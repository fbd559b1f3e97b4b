"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from feedgauge.experiments.units import Pair
from feedgauge.functions.clock import loaded_since
from feedgauge.operators.action_log import union_action_logs
from feedgauge.period import Period
from feedgauge.plans import analyses, morning, reports, slice_load
from feedgauge.plans.attribute_table import store_attribute_history
from feedgauge.plans.export_load import load_export
from feedgauge.plans.involvement_table import InvolvementTable
from feedgauge.queries import experiments, groups, loads, models, product, streams
from feedgauge.queries.scope import Scope
from feedgauge.session import session_builder
from feedgauge.sources.exports import FEED_EXPORT, MESSAGE_EXPORT
from feedgauge.sources.slice_table import SliceTable
from feedgauge.sources.sql import run_sql
from feedgauge.sources.tables import read_table, overwrite_days_and_read
from feedgauge.sources.warehouse import CatalogWarehouse, ParquetWarehouse, Warehouse
from feedgauge.stats import bootstrap, subsamples
from feedgauge.streaming import daily
from feedgauge.streaming.dedup import follow_distinct_events
from feedgauge.streaming.experiments import follow_experiments
from feedgauge.streaming.run import StreamSettings

Options = argparse.Namespace

QUERIES = {
    name: query
    for module in (loads, product, groups, experiments, streams, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
EXPORTS = {"feed_export": FEED_EXPORT, "message_export": MESSAGE_EXPORT}
STREAMS = {
    "feed-kpis": daily.follow_feed_kpis,
    "service-mix": daily.follow_service_mix,
    "user-sessions": daily.follow_user_sessions,
    "experiments": follow_experiments,
    "distinct-events": follow_distinct_events,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    if options.data is None:
        warehouse = CatalogWarehouse(spark, options.database)
    else:
        warehouse = ParquetWarehouse(spark, options.data)
    if (result := options.job(warehouse, options)) is not None:
        result.show(options.show, truncate=False)


def _morning(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load the slices and write both reports, skipping completed jobs."""
    morning.run_morning_jobs(
        warehouse, options.as_of, options.output, options.table, options.jobs
    )
    return morning.summarize_outputs(warehouse.spark, options.output)


def _load_slices(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load yesterday's slices into the slice table."""
    return slice_load.load_day(
        warehouse, options.as_of, _build_slice_table(warehouse, options)
    )


def _backfill_slices(warehouse: Warehouse, options: Options) -> DataFrame:
    """Backfill the slice table for all complete days."""
    table = _build_slice_table(warehouse, options)
    return slice_load.backfill(warehouse, options.as_of, table, options.since)


def _repair_slices(warehouse: Warehouse, options: Options) -> DataFrame:
    """Update the slice table with late-arriving events."""
    table = _build_slice_table(warehouse, options)
    return slice_load.repair_late_days(
        warehouse, options.as_of, table, options.loaded_since
    )


def _follow_slices(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming query that updates the slice table as log files arrive."""
    table = _build_slice_table(warehouse, options)
    daily.start_slices_stream(
        warehouse, table, _build_stream_settings(options)
    ).awaitTermination()


def _follow(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming query that updates its output table as log files arrive."""
    settings = replace(
        _build_stream_settings(options), users_per_part=options.users_per_part
    )
    STREAMS[options.stream](warehouse, options.output, settings).awaitTermination()


def _feed_report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Write yesterday's feed report."""
    return reports.write_feed_report(warehouse, options.as_of, options.output)[
        "feed_report"
    ]


def _app_report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Write yesterday's app-wide report."""
    table = options.involvement and InvolvementTable(
        warehouse.spark, options.involvement
    )
    return reports.write_app_report(warehouse, options.as_of, options.output, table)[
        "app_report"
    ]


def _aa_report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run an A/A test on two untreated groups to validate the user split."""
    report_args = (warehouse, options.period, options.groups, options.output)
    sampling_args = (options.sample_size, options.subsamples, options.seed)
    report_tables = analyses.write_aa_report(*report_args, *sampling_args)
    return report_tables["aa_verdict"]


def _ab_report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Compare control and treatment CTR using six methods."""
    report_args = (warehouse, options.period, options.groups, options.output)
    report_tables = analyses.write_ab_report(
        *report_args, options.replicates, options.seed
    )
    return report_tables["ab_scorecard"]


def _linearization_report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Test raw CTR and linearized likes for pairs of groups."""
    report_args = (warehouse, options.period, options.pairs, options.output)
    report_tables = analyses.write_linearization_report(*report_args)
    return report_tables["linearization_tests"]


def _load_export(warehouse: Warehouse, options: Options) -> DataFrame:
    """Parse and validate a text export, quarantining invalid lines."""
    lines = warehouse.table(options.export)
    layout = EXPORTS[options.export]
    loaded_df = load_export(lines, layout, options.output, options.quarantine)
    return loaded_df.groupBy("reject_reason").count()


def _partition_log(warehouse: Warehouse, options: Options) -> DataFrame:
    """Write a date-partitioned copy of a log to enable partition pruning."""
    partitioned_df = overwrite_days_and_read(
        warehouse.table(options.log), options.output
    )
    return partitioned_df.groupBy("event_date").count().orderBy("event_date")


def _merge_involvement(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge newly loaded events into the per-user involvement table."""
    actions = union_action_logs(warehouse.feed(), warehouse.messages())
    table = InvolvementTable(warehouse.spark, options.output)
    merged_df = table.merge(actions.filter(loaded_since(options.loaded_since)))
    return merged_df.groupBy("change_type").count()


def _attribute_history(warehouse: Warehouse, options: Options) -> DataFrame:
    """Write the history of each user's attributes and experiment group."""
    return store_attribute_history(warehouse, options.output)


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a Spark SQL statement with named parameters."""
    result = run_sql(
        warehouse, options.statement, dict(options.tables), dict(options.values)
    )
    return _save_result(result, options)


def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run one of the predefined queries."""
    if options.data is None:
        raise SystemExit("the ready-made queries read a folder; pass --data")
    query = QUERIES[options.query]
    query_args = [warehouse.spark, options.data]
    if options.scope:
        if "scope" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{options.query} covers all days and groups, and takes no --scope"
            )
        query_args.append(Scope(**dict(options.scope)))
    return _save_result(query(*query_args), options)


def _save_result(result: DataFrame, options: Options) -> DataFrame:
    if options.save is None:
        return result
    result.write.parquet(options.save)
    return read_table(result.sparkSession, options.save, result.schema)


def _build_slice_table(warehouse: Warehouse, options: Options) -> SliceTable:
    return SliceTable(warehouse.spark, options.table, options.table_path)


def _build_stream_settings(options: Options) -> StreamSettings:
    return StreamSettings(options.state, options.interval, options.files_per_batch)


def _period(text: str) -> Period:
    try:
        start_date, end_date = map(date.fromisoformat, text.split(":"))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not two dates joined by a colon"
        ) from None
    return Period(start_date, end_date)


def _pair(text: str) -> Pair:
    try:
        control, treatment = map(int, text.split(":"))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not two groups, such as 1:2"
        ) from None
    return Pair(control, treatment)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


_SCOPE_FIELD_PARSERS = {
    "as_of": date.fromisoformat,
    "aa_period": _period,
    "aa_pair": _pair,
    "test_period": _period,
    "pair": _pair,
    "pairs": lambda text: [_pair(part) for part in text.split(",")],
}


def _scope_field(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    if name not in _SCOPE_FIELD_PARSERS:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join(_SCOPE_FIELD_PARSERS)}"
        )
    return name, _SCOPE_FIELD_PARSERS[name](value)


_KEY_VALUE_ARG = dict(type=_assignment, nargs="+", default=(), metavar="NAME=VALUE")
_DATE_ARG = dict(type=date.fromisoformat, metavar="YYYY-MM-DD")
_PAIR_ARG = dict(type=_pair, required=True, metavar="CONTROL:TREATMENT")

_ARGUMENT_SPECS = {
    "query": dict(choices=QUERIES, metavar="query", help=", ".join(QUERIES)),
    "statement": dict(help="the SQL text"),
    "export": dict(choices=EXPORTS),
    "log": dict(choices=("feed_actions", "message_actions")),
    "stream": dict(choices=STREAMS),
    "--as-of": dict(_DATE_ARG, required=True, help="the morning of the run"),
    "--since": dict(_DATE_ARG, help="the first day to load"),
    "--period": dict(type=_period, required=True, metavar="FIRST_DAY:LAST_DAY"),
    "--scope": dict(
        _KEY_VALUE_ARG, type=_scope_field, help=", ".join(_SCOPE_FIELD_PARSERS)
    ),
    "--tables": dict(_KEY_VALUE_ARG, help="parameters that name tables"),
    "--values": dict(_KEY_VALUE_ARG, help="all other parameters"),
    "--save": dict(help="a new folder to store the whole result in"),
    "--loaded-since": dict(
        type=datetime.fromisoformat, default=datetime.min, metavar="TIME"
    ),
    "--output": dict(required=True, help="the folder to store results in"),
    "--involvement": dict(
        help="the table of merge-involvement, read instead of all history"
    ),
    "--quarantine": dict(required=True, help="the folder for invalid lines"),
    "--table": dict(default=morning.SLICE_TABLE, help="the name of the slice table"),
    "--table-path": dict(help="where the slice table's files lie"),
    "--jobs": dict(nargs="+", choices=morning.JOBS, default=morning.JOBS),
    "--groups": _PAIR_ARG,
    "--pairs": dict(_PAIR_ARG, nargs="+"),
    "--sample-size": dict(type=int, default=subsamples.SAMPLE_SIZE),
    "--subsamples": dict(type=int, default=subsamples.REPLICATES),
    "--replicates": dict(type=int, default=bootstrap.REPLICATES),
    "--seed": dict(type=int, default=0),
    "--state": dict(required=True, help="the stream's own folder on shared storage"),
    "--interval": dict(help="such as '5 minutes'; without it, stop when caught up"),
    "--files-per-batch": dict(type=int),
    "--users-per-part": dict(
        type=int, default=StreamSettings.users_per_part, help="rows a file"
    ),
}

_JOB_ARGUMENTS: dict[Callable[[Warehouse, Options], DataFrame | None], str] = {
    _morning: "--as-of --output --table --jobs",
    _load_slices: "--as-of --table --table-path",
    _backfill_slices: "--as-of --since --table --table-path",
    _repair_slices: "--as-of --loaded-since --table --table-path",
    _follow_slices: "--table --table-path --state --interval --files-per-batch",
    _follow: "stream --output --state --interval --files-per-batch --users-per-part",
    _feed_report: "--as-of --output",
    _app_report: "--as-of --output --involvement",
    _attribute_history: "--output",
    _aa_report: "--period --groups --output --sample-size --subsamples --seed",
    _ab_report: "--period --groups --output --replicates --seed",
    _linearization_report: "--period --pairs --output",
    _load_export: "export --output --quarantine",
    _partition_log: "log --output",
    _merge_involvement: "--loaded-since --output",
    _sql: "statement --tables --values --save",
    _query: "query --scope --save",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedgauge")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, arg_names in _JOB_ARGUMENTS.items():
        command_name = job.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help="a folder of Parquet tables")
        source_group.add_argument(
            "--database", help="a database of the session's catalog"
        )
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENT_SPECS[name])
    return parser
