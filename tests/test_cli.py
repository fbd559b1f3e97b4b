"""Smoke tests that run every CLI subcommand on the small_app dataset."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

import pytest

from feedgauge.cli import QUERIES, main
from feedgauge.sources.scratch import unique_name
from tests.small_app import TABLES

WEEK_PERIOD_ARG = "--period 2024-01-24:2024-01-30"


@pytest.mark.parametrize(
    "command, printed",
    [
        ("morning --as-of 2024-01-31 --output {out} --table {table}", "app_series"),
        (
            "load-slices --as-of 2024-01-31 --table {table} --table-path {out}",
            "Android",
        ),
        (
            "backfill-slices --as-of 2024-01-31 --since 2024-01-29 --table {table}",
            "2024-01-29",
        ),
        ("repair-slices --as-of 2024-01-31 --table {table}", "change_type"),
        ("follow-slices --table {table} --table-path {out} --state {side}", ""),
        ("follow feed-kpis --output {out} --state {side}", ""),
        ("feed-report --as-of 2024-01-31 --output {out}", "DAU 3"),
        ("app-report --as-of 2024-01-31 --output {out}", "2.75 actions"),
        (
            f"aa-report {WEEK_PERIOD_ARG} --groups 1:2 --subsamples 5 --output {{out}}",
            "alarm",
        ),
        (
            f"ab-report {WEEK_PERIOD_ARG} --groups 1:2 --replicates 5 --output {{out}}",
            "bucket_welch",
        ),
        (
            f"linearization-report {WEEK_PERIOD_ARG} --pairs 1:2 0:3 --output {{out}}",
            "p_fell",
        ),
        ("load-export message_export --output {side} --quarantine {out}", "fields"),
        ("partition-log feed_actions --output {out}", "2024-01-28"),
        (
            "merge-involvement --loaded-since 2024-01-30T09:00 --output {out}",
            "inserted",
        ),
        ("query user_involvement", "superactive"),
        ("query service_mix_daily --scope as_of=2024-01-31 --save {out}", "2.75"),
        (
            "query rank_sum_tests --scope test_period=2024-01-28:2024-01-30 pairs=1:77,0:3",
            "77",
        ),
        (
            "sql 'SELECT max(os) FROM IDENTIFIER(:log) WHERE event_date = :day' "
            "--tables log=feed_actions --values day=2024-01-28",
            "Android",
        ),
    ],
)
def test_subcommand_runs(warehouse_of, tmp_path, capsys, command, printed):
    warehouse = warehouse_of(**TABLES, message_export=[dict(line_id=1, line="")])
    output_dir = tmp_path / "out"
    aux_dir = tmp_path / "side"
    args = shlex.split(
        command.format(out=output_dir, side=aux_dir, table=unique_name("slices"))
    )
    main([*args, "--data", warehouse.folder])
    assert printed in capsys.readouterr().out
    assert any(output_dir.rglob("*.parquet")) == ("{out}" in command)


def test_data_source_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["feed-report", "--as-of", "2024-01-31", "--output", "reports"])
    assert "--data --database" in capsys.readouterr().err


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == sorted(
        QUERIES
    )
