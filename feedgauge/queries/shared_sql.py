"""Shared fragments of the DuckDB reference SQL that the Spark queries are tested against.

The reference SQL favors simplicity and deliberately uses different algorithms from Spark: full
window scans for sessions, explicit ranks for the rank-sum test, numerical integration for p-values.
"""

from __future__ import annotations

from feedgauge.period import Period
from feedgauge.queries.scope import DEFAULT_SCOPE

# The reference SQL assumes the default query scope.
AS_OF = DEFAULT_SCOPE.as_of
AA_WEEK = DEFAULT_SCOPE.aa_period
TEST_WEEK = DEFAULT_SCOPE.test_period
YESTERDAY = DEFAULT_SCOPE.yesterday
LAST_TWO_DAYS = DEFAULT_SCOPE.last_two_days
LAST_WEEK = DEFAULT_SCOPE.last_week

FEED = "(SELECT *, time::DATE AS event_date FROM feed_actions)"
MESSAGES = "(SELECT *, time::DATE AS event_date FROM message_actions)"

ACTIONS = f"""(
    SELECT user_id, time, event_date, action, os, loaded_at, 'feed' AS service, NULL AS receiver_id
    FROM {FEED}
    UNION ALL
    SELECT user_id, time, event_date, 'message', os, loaded_at, 'messenger', receiver_id
    FROM {MESSAGES}
)"""

GAPS = f"""(
    SELECT *, coalesce(date_diff('second', previous_time, moment), 0) AS gap
    FROM (
        SELECT *, row_number() OVER own_day AS step, lag(moment) OVER own_day AS previous_time
        FROM (SELECT *, date_trunc('second', time) AS moment FROM {ACTIONS})
        WINDOW own_day AS (PARTITION BY user_id, event_date ORDER BY moment, action NULLS FIRST)
    )
)"""

LIKES_VIEWS = """
    count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views"""
LIKES_VIEWS_CTR = f"{LIKES_VIEWS}, likes / nullif(views, 0) AS ctr"


def period_filter_sql(period: Period) -> str:
    """Build a predicate restricting ``event_date`` to ``period``, which must have both bounds."""
    return f"event_date BETWEEN DATE '{period.first}' AND DATE '{period.last}'"


def round_half_even_sql(expr: str, scale: int = 100) -> str:
    """Build SQL that rounds ``expr`` half to even, to the nearest ``1 / scale``."""
    return f"round_even(({expr})::DOUBLE * {scale}, 0) / {scale}"


def units_sql(period: Period, group_filter: str, split_by: str = "") -> str:
    """Build SQL for per-user metrics over rows whose ``exp_group`` matches ``group_filter``."""
    return f"""(
        SELECT exp_group, user_id, {split_by} {LIKES_VIEWS_CTR}
        FROM {FEED} WHERE {period_filter_sql(period)} AND exp_group {group_filter}
        GROUP BY {split_by} exp_group, user_id
    )"""


def unpivot_dimensions_sql(relation: str, *dimensions: str) -> str:
    """Build SQL that unpivots ``dimensions`` into ``dimension`` and ``dimension_value`` columns."""
    selects = (
        f"SELECT *, '{name}' AS dimension, {name}::VARCHAR AS dimension_value FROM {relation}"
        for name in dimensions
    )
    return f"({' UNION ALL '.join(selects)})"


def unpivot_metrics_sql(relation: str, *metrics: str) -> str:
    """Build SQL that unpivots ``metrics`` into ``metric`` and ``value`` columns."""
    selects = (
        f"SELECT *, '{name}' AS metric, {name}::DOUBLE AS value FROM {relation}"
        for name in metrics
    )
    return f"({' UNION ALL '.join(selects)})"


def _upper_tail_sql(lower_bound: str, log_density: str) -> str:
    """Build SQL integrating a density in ``u`` above ``lower_bound`` by exp-sinh quadrature."""
    offset = "exp(pi() / 2 * sinh(i / 64))"
    density = f"[exp({log_density}) FOR u IN [{lower_bound} + {offset}]][1]"
    weight = f"{offset} * pi() / 2 * cosh(i / 64) / 64"
    return f"list_sum([{density} * {weight} FOR i IN range(-300, 301)])"


def two_sided_normal_p_sql(z: str) -> str:
    """Build SQL for twice the standard normal upper-tail probability at ``z``, capped at 1."""
    tail = _upper_tail_sql(z, "-u * u / 2 - ln(2 * pi()) / 2")
    return f"CASE WHEN {z} <= 0 THEN 1 WHEN {z} > 0 THEN 2 * {tail} END"


_T_LOG_DENSITY = "lgamma((df + 1) / 2) - lgamma(df / 2) - ln(df * pi()) / 2 - (df + 1) / 2 * ln(1 + u * u / df)"
T_P_VALUE = f"2 * {_upper_tail_sql('abs(t)', _T_LOG_DENSITY)}"


def variance_sql(predicate: str) -> str:
    """Build SQL for the sample variance of ``value`` in matching rows; exactly 0 if constant."""
    is_non_constant = f"count(DISTINCT value) FILTER ({predicate}) > 1"
    return f"var_samp(value) FILTER ({predicate}) * ({is_non_constant})::INTEGER"


def two_sample_moments_sql(relation: str, keys: str) -> str:
    """Build SQL for the count, mean and squared standard error of ``value`` in each arm."""
    return f"""(
        SELECT {keys},
            count(value) FILTER (NOT treated) AS n_control,
            count(value) FILTER (treated) AS n_treatment,
            avg(value) FILTER (NOT treated) AS mean_control,
            avg(value) FILTER (treated) AS mean_treatment,
            {variance_sql("NOT treated")} / n_control AS noise_control,
            {variance_sql("treated")} / n_treatment AS noise_treatment
        FROM {relation} GROUP BY {keys}
    )"""


def welch_sql(relation: str, keys: str) -> str:
    """Build SQL for Welch's t-test of ``value`` between control and ``treated`` rows."""
    return f"""(
        SELECT *, {T_P_VALUE} AS p_value
        FROM (
            SELECT *, nullif(noise_control + noise_treatment, 0) AS noise,
                (mean_control - mean_treatment) / sqrt(noise) AS t,
                noise ^ 2 / (noise_control ^ 2 / (n_control - 1)
                    + noise_treatment ^ 2 / (n_treatment - 1)) AS df
            FROM {two_sample_moments_sql(relation, keys)}
        )
    )"""


def mann_whitney_sql(relation: str, keys: str) -> str:
    """Build SQL for the Mann-Whitney U test of ``value`` between arms, using mid-ranks."""
    return f"""(
        WITH ranked AS (
            SELECT *, count(value) OVER (PARTITION BY {keys}, value) AS tied,
                rank() OVER (PARTITION BY {keys} ORDER BY value NULLS LAST)
                    + (tied - 1) / 2 AS midrank
            FROM {relation}
        ), summed AS (
            SELECT {keys},
                count(value) FILTER (NOT treated) AS n_control,
                count(value) FILTER (treated) AS n_treatment,
                count(value) AS n,
                nullif(n_control * n_treatment, 0) AS pairs,
                sum(midrank) FILTER (NOT treated AND value IS NOT NULL) AS rank_sum,
                sum(tied * tied - 1) FILTER (value IS NOT NULL) AS ties
            FROM ranked GROUP BY {keys}
        ), scored AS (
            SELECT *, if(pairs > 0, rank_sum - n_control * (n_control + 1) / 2, NULL) AS statistic,
                (abs(statistic - pairs / 2) - 0.5)
                    / sqrt(nullif(pairs / 12 * (n + 1 - ties / (n * (n - 1))), 0)) AS z
            FROM summed
        )
        SELECT *, {two_sided_normal_p_sql("z")} AS p_value FROM scored
    )"""


def benjamini_hochberg_sql(test_results: str, family: str = "NULL") -> str:
    """Build SQL that adds Benjamini-Hochberg ``p_adjusted`` and ``rejected`` columns."""
    return f"""(
        SELECT * EXCLUDE (scaled),
            if(p_value IS NULL, NULL, min(scaled) OVER (
                PARTITION BY {family} ORDER BY p_value DESC NULLS LAST)) AS p_adjusted,
            p_adjusted <= 0.05 AS rejected
        FROM (
            SELECT *, p_value * count(p_value) OVER (PARTITION BY {family})
                / row_number() OVER (PARTITION BY {family} ORDER BY p_value NULLS LAST) AS scaled
            FROM {test_results}
        )
    )"""
