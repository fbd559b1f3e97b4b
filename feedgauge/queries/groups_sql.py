"""DuckDB reference SQL for the queries in ``groups``."""

from __future__ import annotations

from feedgauge.queries.shared_sql import (
    TEST_WEEK,
    unpivot_dimensions_sql,
    unpivot_metrics_sql,
    units_sql,
)

TEST_PERIOD_UNITS = units_sql(TEST_WEEK, "IN (1, 2)")

_ATTRIBUTES = "gender, age, country, os, source,"
_AUTO_BIN_COUNT = "ceil(greatest(log2(n) + 1, span * cbrt(n) / nullif(2 * iqr, 0)))"

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5


def _with_xxhash64(relation: str) -> str:
    """Return SQL that adds column ``h``, the XXH64 hash (seed 0) of the 8-byte ``user_id``."""
    steps = [
        f"h * {_PRIME_2}::UHUGEINT",
        "(h << 31) | (h >> 33)",
        f"h * {_PRIME_1}::UHUGEINT",
        f"xor(h, {_PRIME_5 + 8}::UHUGEINT)",
        "(h << 27) | (h >> 37)",
        f"h * {_PRIME_1}::UHUGEINT + {_PRIME_4}::UHUGEINT",
        f"xor(h, h >> 33) * {_PRIME_2}::UHUGEINT",
        f"xor(h, h >> 29) * {_PRIME_3}::UHUGEINT",
        "xor(h, h >> 32)",
    ]
    relation = f"(SELECT *, ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT AS h FROM {relation})"
    for step in steps:
        relation = (
            f"(SELECT * REPLACE (({step}) % {2**64}::UHUGEINT AS h) FROM {relation})"
        )
    return relation


def _binned_sql(relation: str, partition_by: str, bins: str = _AUTO_BIN_COUNT) -> str:
    return f"""(
        SELECT *,
            if(span = 0, 1, {bins})::BIGINT AS bins,
            if(span = 0, 0, least(floor((value - lowest) / span * bins), bins - 1))::BIGINT AS bin,
            lowest + bin * span / bins AS bin_low, span / bins AS bin_width
        FROM (
            SELECT *, count(*) OVER panel AS n, min(value) OVER panel AS lowest,
                max(value) OVER panel - lowest AS span,
                quantile_cont(value, 0.75) OVER panel - quantile_cont(value, 0.25) OVER panel AS iqr
            FROM {relation} WHERE value IS NOT NULL WINDOW panel AS (PARTITION BY {partition_by})
        )
    )"""


UNITS = f"SELECT * FROM {units_sql(TEST_WEEK, 'IS NOT DISTINCT FROM exp_group')}"

UNITS_BY_ATTRIBUTES = f"SELECT * FROM {units_sql(TEST_WEEK, 'IN (1, 2)', _ATTRIBUTES)}"

TOP_VIEWERS = f"""
    SELECT (row_number() OVER (ORDER BY views DESC, exp_group, user_id))::INTEGER AS row_no, *
    FROM {units_sql(TEST_WEEK, "IS NOT NULL")} QUALIFY row_no <= 5
"""

GROUP_SUMMARY = f"""
    SELECT exp_group, count(*) AS users, count(ctr) AS users_with_ctr,
        sum(likes)::BIGINT AS total_likes, sum(views)::BIGINT AS total_views,
        total_likes / nullif(total_views, 0) AS global_ctr,
        avg(ctr) AS mean_ctr, median(ctr) AS median_ctr
    FROM {units_sql(TEST_WEEK, "IS NOT NULL")} GROUP BY exp_group
"""

BUCKETS = f"""
    SELECT exp_group, (h % 50::UHUGEINT)::INTEGER AS bucket, count(*) AS users,
        sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
        list(ctr ORDER BY ctr NULLS LAST)[floor(0.9 * count(ctr))::BIGINT + 1] AS ctr9
    FROM {_with_xxhash64(TEST_PERIOD_UNITS)} GROUP BY 1, 2
"""

BUCKET_HISTOGRAM = f"""
    WITH pools AS (SELECT exp_group, bucket_ctr AS value FROM ({BUCKETS}))
    SELECT exp_group, bin, bins, bin_low, bin_width, count(*) AS buckets
    FROM {_binned_sql("pools", "NULL", bins="40")} GROUP BY ALL
"""

SMOOTHED_UNITS = f"""
    SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS global_ctr,
        (likes + 5 * global_ctr) / (views + 5) AS smoothed_ctr
    FROM {TEST_PERIOD_UNITS} WINDOW own AS (PARTITION BY exp_group)
"""

LINEARIZED_UNITS = f"""
    SELECT exp_group, user_id, control_group, likes, views,
        sum(likes) FILTER (exp_group = control_group) OVER pair
            / nullif(sum(views) FILTER (exp_group = control_group) OVER pair, 0) AS control_ctr,
        likes - control_ctr * views AS lin_likes
    FROM (
        SELECT *, if(exp_group IN (0, 3), 0, 1) AS control_group
        FROM {units_sql(TEST_WEEK, "BETWEEN 0 AND 3")}
    ) WINDOW pair AS (PARTITION BY control_group)
"""

METRIC_HISTOGRAMS = f"""
    WITH tested AS (
        SELECT *, likes / nullif(views, 0) AS ctr FROM ({LINEARIZED_UNITS}) WHERE control_group = 1
    ), long AS {unpivot_metrics_sql("tested", "ctr", "likes", "views", "lin_likes")}
    SELECT metric, exp_group, bin, bins, bin_low, bin_width, count(*) AS users
    FROM {_binned_sql("long", "metric")} GROUP BY ALL
"""

SEGMENT_HISTOGRAMS = f"""
    WITH treated AS (SELECT *, ctr AS value FROM {units_sql(TEST_WEEK, "= 2", _ATTRIBUTES)}),
        binned AS {_binned_sql("treated", "exp_group")}
    SELECT dimension, dimension_value, bin, bins, bin_low, bin_width, count(*) AS users
    FROM {unpivot_dimensions_sql("binned", "os", "source", "country", "gender")} GROUP BY ALL
"""

SMOOTHING_HISTOGRAM = f"""
    WITH variants AS (
        SELECT ctr AS raw, smoothed_ctr AS smoothed FROM ({SMOOTHED_UNITS}) WHERE exp_group = 2
    ), long AS {unpivot_metrics_sql("variants", "raw", "smoothed")}
    SELECT metric AS method, bin, bins, bin_low, bin_width, count(*) AS users
    FROM {_binned_sql("long", "NULL")} GROUP BY ALL
"""

CTR_BOX_PLOTS = f"""
    WITH variants AS (
        SELECT exp_group, ctr AS raw, smoothed_ctr AS smoothed FROM ({SMOOTHED_UNITS})
    )
    SELECT exp_group, metric AS method, count(*) AS users, q1, q2, q3,
        min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
        count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1, median(value) OVER box AS q2,
            quantile_cont(value, 0.75) OVER box AS q3,
            value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM {unpivot_metrics_sql("variants", "raw", "smoothed")} WHERE value IS NOT NULL
        WINDOW box AS (PARTITION BY exp_group, metric)
    ) GROUP BY ALL
"""

LIKES_VIEWS_POINTS = f"""
    SELECT exp_group, likes, views, count(*) AS users, ctr FROM {TEST_PERIOD_UNITS} GROUP BY ALL
"""
