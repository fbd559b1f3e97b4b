"""Test column expressions against known values and independent implementations."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import pytest
import xxhash
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import safe_divide, rounded
from feedgauge.functions.clock import second_of_day, time_at
from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.probability import (
    log_gamma,
    normal_two_sided,
    t_two_sided_p_value,
)
from tests.rows import make_df


def evaluate(spark, function, values, data_type="double"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def test_rounding_is_half_to_even_in_double_precision(spark):
    actual = evaluate(spark, rounded, [0.125, 0.375, 0.545, 1.015, None])
    assert actual == [0.12, 0.38, 0.55, 1.01, None]


def test_division_by_zero_is_null(spark):
    assert evaluate(
        spark, lambda x: safe_divide(F.lit(1), x), [4, 0, None], "long"
    ) == [0.25, None, None]


@pytest.mark.parametrize("kind, width", [("int", 4), ("long", 8)])
@pytest.mark.parametrize("buckets", [7, 50, 64])
def test_hash_bucket_matches_reference_xxhash64(spark, kind, width, buckets):
    limit = 2 ** (8 * width - 1)
    rng = random.Random(1)
    ids = [
        0,
        1,
        -1,
        -limit,
        limit - 1,
        *(rng.randrange(-limit, limit) for _ in range(500)),
    ]
    hashes = [
        xxhash.xxh64_intdigest(key.to_bytes(width, "little", signed=True))
        for key in ids
    ]
    actual = evaluate(spark, lambda key: hash_bucket(key, buckets), ids, kind)
    assert actual == [value % buckets for value in hashes]


@pytest.mark.parametrize(
    "df, closed_form, tolerance",
    [
        (1, lambda t: 1 - 2 * math.atan(t) / math.pi, 1e-12),
        (2, lambda t: 1 - t / math.sqrt(2 + t * t), 1e-12),
        (1e10, lambda t: math.erfc(t / math.sqrt(2)), 1e-4),
    ],
)
def test_t_p_values_match_closed_forms(spark, df, closed_form, tolerance):
    values = [0.0, 0.001, -0.5, 1.0, 2.0, -8.0]
    *actual, null_result = evaluate(
        spark, lambda t: t_two_sided_p_value(t, F.lit(df)), [*values, None]
    )
    assert actual == pytest.approx(
        [closed_form(abs(t)) for t in values], rel=tolerance, abs=0
    )
    assert null_result is None


def test_normal_p_values_retain_precision_in_tails(spark):
    values = [0.0, -1.959964, 10.0, 30.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in values]
    assert evaluate(spark, normal_two_sided, values) == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_log_gamma_is_accurate_over_full_range(spark):
    values = [1e-12, 0.01, 0.5, 1.0, 2.0, 7.3, 171.0, 1e6, 1e13]
    expected = [math.lgamma(x) for x in values]
    assert evaluate(spark, log_gamma, values) == pytest.approx(
        expected, rel=1e-12, abs=1e-12
    )


@pytest.mark.parametrize(
    "day", [date(2023, 3, 26), date(2023, 10, 29), date(1969, 12, 31)]
)
def test_time_of_day_arithmetic_ignores_daylight_saving(spark, day):
    timestamp = datetime(day.year, day.month, day.day, 2, 30, 0, 700_000)
    df = make_df(spark, "event_date date, time timestamp_ntz", [(day, timestamp)])
    actual = df.select(
        second_of_day(), time_at(F.col("event_date"), second_of_day())
    ).first()
    assert tuple(actual) == (9_000, timestamp.replace(microsecond=0))
