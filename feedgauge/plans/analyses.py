"""The three experiment reports. Each writes its tables to one folder and returns them by name.

Tables are partitioned by ``analysis``, a label built from the period and the groups, so reports for
different experiments can share a folder and a rerun overwrites only its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedgauge.experiments import split_quality
from feedgauge.experiments.buckets import compute_bucket_histogram, build_bucket_table
from feedgauge.experiments.describe import summarize_groups
from feedgauge.experiments.effects import linearization_tests
from feedgauge.experiments.scorecard import build_ctr_scorecard
from feedgauge.experiments.units import (
    UNIT_KEYS,
    Pair,
    assign_arms,
    get_group_ids,
    build_unit_table,
    with_linearized_likes,
)
from feedgauge.functions.actions import ctr
from feedgauge.functions.arithmetic import totals
from feedgauge.period import Period
from feedgauge.plans.outputs import store_outputs
from feedgauge.primitives.reshape import unpivot_metrics
from feedgauge.sources.scratch import materialize, materialize_all
from feedgauge.sources.warehouse import Warehouse
from feedgauge.stats import bootstrap, subsamples
from feedgauge.stats.distributions import compute_histogram

P_VALUE_BINS = 100


def write_aa_report(
    warehouse: Warehouse,
    period: Period,
    pair: Pair,
    folder: str,
    sample_size: int = subsamples.SAMPLE_SIZE,
    replicates: int = subsamples.REPLICATES,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Validate the user split with an A/A test. ``aa_verdict`` holds the single-row result."""
    segment_units = materialize(
        build_unit_table(warehouse.feed(period), pair, split_quality.BALANCE_DIMENSIONS)
    )
    unit_counts = segment_units.groupBy(*UNIT_KEYS).agg(*totals("likes", "views"))
    units = materialize(unit_counts.withColumn("ctr", ctr()))
    samples = split_quality.subsample_viewers(
        units, pair, sample_size, replicates, seed
    )
    test_results, segment_counts = materialize_all(
        split_quality.run_replicate_tests(samples),
        split_quality.count_segment_users(segment_units),
    )
    ctrs = _rename_to_value(units, "ctr")
    p_values = _rename_to_value(test_results, "p_value")
    outputs = {
        "aa_verdict": lambda: split_quality.summarize_split_quality(
            units, pair, test_results
        ),
        "aa_segment_users": lambda: segment_counts,
        "aa_segment_balance": lambda: split_quality.compare_segment_sizes(
            segment_counts, pair
        ),
        "aa_ctr_histogram": lambda: compute_histogram(
            ctrs, "users", series=["exp_group"]
        ),
        "aa_p_value_histogram": lambda: compute_histogram(
            p_values, "tests", bins=P_VALUE_BINS
        ),
    }
    return store_outputs(
        warehouse.spark,
        folder,
        "analysis",
        _build_report_label(period, [pair]),
        outputs,
    )


def write_ab_report(
    warehouse: Warehouse,
    period: Period,
    pair: Pair,
    folder: str,
    replicates: int = bootstrap.REPLICATES,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Compare CTR between control and treatment. ``ab_scorecard`` has one row per method."""
    units = materialize(build_unit_table(warehouse.feed(period), pair))
    buckets, bootstrap_draws = materialize_all(
        build_bucket_table(units),
        bootstrap.bootstrap_ctr(assign_arms(units, [pair]), replicates, seed),
    )
    unpivoted_draws = unpivot_metrics(
        bootstrap_draws, ["control_ctr", "treatment_ctr", "difference"]
    )
    outputs = {
        "ab_scorecard": lambda: build_ctr_scorecard(
            units, buckets, bootstrap_draws, pair
        ),
        "ab_groups": lambda: summarize_groups(units),
        "ab_bootstrap_histograms": lambda: compute_histogram(
            unpivoted_draws, "replicates", panels=["metric"]
        ),
        "ab_bucket_histogram": lambda: compute_bucket_histogram(buckets),
    }
    return store_outputs(
        warehouse.spark,
        folder,
        "analysis",
        _build_report_label(period, [pair]),
        outputs,
    )


def write_linearization_report(
    warehouse: Warehouse, period: Period, pairs: Sequence[Pair], folder: str
) -> dict[str, DataFrame]:
    """Test raw CTR and linearized likes. ``linearization_tests`` has one row per pair."""
    arms = assign_arms(
        build_unit_table(warehouse.feed(period), get_group_ids(pairs)), pairs
    )
    linearized = materialize(with_linearized_likes(arms))

    def build_histograms() -> DataFrame:
        metric_values = unpivot_metrics(linearized, ["ctr", "lin_likes"])
        binned = compute_histogram(
            metric_values, "users", panels=["pair", "metric"], series=["exp_group"]
        )
        return binned.select("pair.*", "*").drop("pair")

    outputs = {
        "linearization_tests": lambda: linearization_tests(linearized, pairs),
        "linearization_histograms": build_histograms,
    }
    return store_outputs(
        warehouse.spark, folder, "analysis", _build_report_label(period, pairs), outputs
    )


def _rename_to_value(df: DataFrame, column: str) -> DataFrame:
    return df.withColumnRenamed(column, "value")


def _build_report_label(period: Period, pairs: Sequence[Pair]) -> str:
    pair_labels = [f"{pair.control}v{pair.treatment}" for pair in pairs]
    return "_".join(
        [str(period.first or "start"), str(period.last or "end"), *pair_labels]
    )
