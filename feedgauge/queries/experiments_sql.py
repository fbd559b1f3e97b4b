"""Reference DuckDB SQL for the queries in ``experiments``, except those that sample randomly."""

from __future__ import annotations

from feedgauge.period import Period
from feedgauge.queries.groups_sql import BUCKETS, SMOOTHED_UNITS, TEST_PERIOD_UNITS
from feedgauge.queries.shared_sql import (
    AA_WEEK,
    FEED,
    GAPS,
    LIKES_VIEWS_CTR,
    MESSAGES,
    T_P_VALUE,
    TEST_WEEK,
    benjamini_hochberg_sql,
    mann_whitney_sql,
    unpivot_dimensions_sql,
    unpivot_metrics_sql,
    two_sided_normal_p_sql,
    two_sample_moments_sql,
    units_sql,
    variance_sql,
    welch_sql,
    period_filter_sql,
)

_PAIR_KEY = "control_group, treatment_group"

_PAIRED_UNITS = f"""(
    SELECT *, exp_group = treatment_group AS treated
    FROM (VALUES (0, 3), (1, 2)) pairs({_PAIR_KEY})
    LEFT JOIN {units_sql(TEST_WEEK, "IS NOT NULL")} ON exp_group IN ({_PAIR_KEY})
)"""

REGISTERED_UNITS = f"""(
    SELECT experiment_id, treated, user_id, {LIKES_VIEWS_CTR}
    FROM (
        SELECT *, unnest([false, true]) AS treated, unnest([{_PAIR_KEY}]) AS exp_group FROM experiments
    ) JOIN {FEED} USING (exp_group)
    WHERE event_date >= start_date AND (end_date IS NULL OR event_date <= end_date)
    GROUP BY experiment_id, treated, user_id
)"""


def _linearized_sql(relation: str, partition_keys: str) -> str:
    return f"""(
        SELECT *,
            sum(likes) FILTER (NOT treated) OVER comparison
                / nullif(sum(views) FILTER (NOT treated) OVER comparison, 0) AS control_ctr,
            likes - control_ctr * views AS lin_likes
        FROM {relation} WINDOW comparison AS (PARTITION BY {partition_keys})
    )"""


def _cumulative_units_sql(period: Period, control: int, treatment: int) -> str:
    date_spine = f"(SELECT DATE '{period.first}' + n::INTEGER AS through_date FROM range(7) offsets(n))"
    return f"""(
        SELECT * FROM {date_spine} LEFT JOIN (
            SELECT through_date, exp_group = {treatment} AS treated, user_id, {LIKES_VIEWS_CTR}
            FROM {date_spine} JOIN {FEED} ON event_date BETWEEN DATE '{period.first}' AND through_date
            WHERE exp_group IN ({control}, {treatment}) GROUP BY through_date, exp_group, user_id
        ) USING (through_date)
    )"""


def _with_treated_flag(subquery: str) -> str:
    return f"(SELECT *, exp_group = 2 AS treated FROM (SELECT 1) LEFT JOIN ({subquery}) ON true)"


SEGMENT_USERS = f"""
    SELECT dimension, dimension_value, exp_group, count(DISTINCT user_id) AS users
    FROM {unpivot_dimensions_sql(FEED, "country", "os", "source", "gender")}
    WHERE {period_filter_sql(AA_WEEK)} AND exp_group IN (2, 3) GROUP BY ALL
"""

SEGMENT_BALANCE = f"""
    SELECT dimension, dimension_value,
        nullif(count(DISTINCT user_id) FILTER (exp_group = 2), 0) AS users_a,
        nullif(count(DISTINCT user_id) FILTER (exp_group = 3), 0) AS users_b,
        (users_a - users_b) / ((users_a + users_b) / 2) * 100 AS difference
    FROM {unpivot_dimensions_sql(FEED, "country", "os", "source", "gender")}
    WHERE {period_filter_sql(AA_WEEK)} AND exp_group IN (2, 3) GROUP BY dimension, dimension_value
"""

GROUP_PAIR_TESTS = f"""
    WITH samples AS (
        SELECT exp_group, count(value) AS n, avg(value) AS mean, {variance_sql("true")} AS spread
        FROM (SELECT *, ctr AS value FROM {units_sql(AA_WEEK, "IS NOT NULL")}) GROUP BY exp_group
    ), tests AS (
        SELECT a.exp_group AS group_a, b.exp_group AS group_b, a.n AS n_a, b.n AS n_b,
            a.mean AS mean_a, b.mean AS mean_b,
            (a.mean - b.mean) / sqrt(nullif((a.n - 1) * a.spread + (b.n - 1) * b.spread, 0)
                / (a.n + b.n - 2) * (1 / a.n + 1 / b.n)) AS t,
            if(t IS NULL, NULL, a.n + b.n - 2) AS df
        FROM samples a JOIN samples b ON a.exp_group < b.exp_group
    )
    SELECT *, p_value < 0.05 AS significant FROM (SELECT *, {T_P_VALUE} AS p_value FROM tests)
"""

DETECTABLE_EFFECTS = f"""
    WITH so_far AS {_cumulative_units_sql(AA_WEEK, 2, 3)},
        long AS {unpivot_metrics_sql("so_far", "ctr", "likes", "views")}
    SELECT (through_date - DATE '{AA_WEEK.first}' + 1)::INTEGER AS test_days, metric,
        n_control AS n_a, n_treatment AS n_b, baseline,
        2.801585 * sqrt(noise_control + noise_treatment) AS mde,
        mde / nullif(baseline, 0) AS relative_mde
    FROM {two_sample_moments_sql("long", "through_date, metric")}
    JOIN (SELECT through_date, metric, avg(value) AS baseline FROM long GROUP BY ALL)
        USING (through_date, metric)
"""

SCORECARD_WITHOUT_BOOTSTRAP = f"""
    WITH users AS (SELECT *, ctr AS welch, ctr AS mann_whitney, smoothed_ctr AS smoothed_welch
            FROM {_with_treated_flag(SMOOTHED_UNITS)}),
        pools AS (SELECT *, bucket_ctr AS bucket_welch, bucket_ctr AS bucket_mann_whitney
            FROM {_with_treated_flag(BUCKETS)}),
        means AS ({unpivot_metrics_sql("users", "welch", "smoothed_welch")}
            UNION ALL BY NAME {unpivot_metrics_sql("pools", "bucket_welch")}),
        ranks AS ({unpivot_metrics_sql("users", "mann_whitney")}
            UNION ALL BY NAME {unpivot_metrics_sql("pools", "bucket_mann_whitney")})
    SELECT *, p_value < 0.05 AS significant
    FROM (
        SELECT metric AS method, t AS statistic, p_value FROM {welch_sql("means", "metric")}
        UNION ALL SELECT metric, statistic, p_value FROM {mann_whitney_sql("ranks", "metric")}
    )
"""

LINEARIZATION_TESTS = f"""
    WITH paired AS {_linearized_sql(_PAIRED_UNITS, _PAIR_KEY)}
    SELECT sizes.*, raw.t AS t_raw, raw.p_value AS p_raw,
        linear.t AS t_linear, linear.p_value AS p_linear,
        p_raw < 0.05 AS significant_raw, p_linear < 0.05 AS significant_linear,
        if(p_raw < 1e-300 AND p_linear < 1e-300, abs(t_linear) > abs(t_raw), p_linear < p_raw)
            AS p_fell
    FROM (
        SELECT {_PAIR_KEY}, count(*) FILTER (NOT treated) AS users_control,
            count(*) FILTER (treated) AS users_treatment, max(control_ctr) AS control_ctr
        FROM paired GROUP BY ALL
    ) sizes
    JOIN {welch_sql(unpivot_metrics_sql("paired", "ctr"), _PAIR_KEY)} raw USING ({_PAIR_KEY})
    JOIN {welch_sql(unpivot_metrics_sql("paired", "lin_likes"), _PAIR_KEY)} linear USING ({_PAIR_KEY})
"""

RANK_SUM_TESTS = f"""
    WITH paired AS {_PAIRED_UNITS}
    SELECT {_PAIR_KEY}, metric, n_control, n_treatment, statistic AS u, z, p_value,
        p_value < 0.05 AS significant
    FROM {mann_whitney_sql(unpivot_metrics_sql("paired", "ctr", "likes", "views"), f"{_PAIR_KEY}, metric")}
"""

BUCKET_TESTS = f"""
    WITH pools AS {_with_treated_flag(BUCKETS)}, long AS {unpivot_metrics_sql("pools", "bucket_ctr", "ctr9")}
    SELECT *, p_value < 0.05 AS significant
    FROM (
        SELECT metric, 'welch' AS method, n_control, n_treatment, t AS statistic, p_value
        FROM {welch_sql("long", "metric")}
        UNION ALL
        SELECT metric, 'mann_whitney', n_control, n_treatment, statistic, p_value
        FROM {mann_whitney_sql("long", "metric")}
    )
"""

POOLED_CTR_INTERVALS = f"""
    WITH pooled AS (
        SELECT exp_group, g,
            count(*) / nullif(count(*) - 1, 0) * sum((likes - g * views) ^ 2)
                / sum(views) ^ 2 AS noise
        FROM (
            SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS g
            FROM {units_sql(TEST_WEEK, "IS NOT NULL")} WINDOW own AS (PARTITION BY exp_group)
        ) GROUP BY exp_group, g
    ), estimates AS (
        SELECT {_PAIR_KEY}, c.g AS control_ctr, t.g AS treatment_ctr, t.g - c.g AS difference,
            sqrt(c.noise + t.noise) AS std_error
        FROM (VALUES (0, 3), (1, 2)) pairs({_PAIR_KEY})
        LEFT JOIN pooled c ON c.exp_group = control_group
        LEFT JOIN pooled t ON t.exp_group = treatment_group
    )
    SELECT *, difference - 1.959964 * std_error AS ci_low,
        difference + 1.959964 * std_error AS ci_high,
        {two_sided_normal_p_sql("abs(difference / nullif(std_error, 0))")} AS p_value
    FROM estimates
"""

PRE_PERIOD_TESTS = f"""
    WITH earlier AS (
        SELECT user_id, {LIKES_VIEWS_CTR} FROM {FEED} WHERE {period_filter_sql(AA_WEEK)} GROUP BY user_id
    ), paired AS (
        SELECT *,
            if(count(DISTINCT x) OVER pair < 2, 0, regr_slope(y, x) OVER pair) AS theta,
            if(x IS NULL, y, y - theta * (x - avg(x) OVER pair)) AS adjusted
        FROM (
            SELECT {_PAIR_KEY}, treated, u.ctr AS y, if(u.views > 0, earlier.ctr, NULL) AS x
            FROM {_PAIRED_UNITS} u LEFT JOIN earlier USING (user_id)
        ) WINDOW pair AS (PARTITION BY {_PAIR_KEY})
    )
    SELECT {_PAIR_KEY}, raw.n_control, raw.n_treatment, theta, raw.t AS t_raw, raw.p_value AS p_raw,
        sharp.t AS t_adjusted, sharp.p_value AS p_adjusted
    FROM {welch_sql(unpivot_metrics_sql("paired", "y"), f"{_PAIR_KEY}, theta")} raw
    JOIN {welch_sql(unpivot_metrics_sql("paired", "adjusted"), _PAIR_KEY)} sharp USING ({_PAIR_KEY})
"""

DAY_BY_DAY_TESTS = f"""
    WITH so_far AS {_linearized_sql(_cumulative_units_sql(TEST_WEEK, 1, 2), "through_date")}
    SELECT through_date, metric, n_control, n_treatment, t, p_value
    FROM {welch_sql(unpivot_metrics_sql("so_far", "ctr", "lin_likes"), "through_date, metric")}
"""

SEQUENTIAL_TESTS = f"""
    WITH spending AS (
        SELECT *, {two_sided_normal_p_sql("bound")} AS spent
        FROM (
            SELECT DATE '{TEST_WEEK.first}' + n::INTEGER AS through_date,
                1.959964 / sqrt((n + 1) / 7) AS bound
            FROM range(7) offsets(n)
        )
    ), portions AS (
        SELECT through_date, spent - lag(spent, 1, 0) OVER (ORDER BY through_date) AS threshold
        FROM spending
    )
    SELECT *, bool_or((p_value < threshold) IS TRUE)
        OVER (PARTITION BY metric ORDER BY through_date) AS can_stop
    FROM ({DAY_BY_DAY_TESTS}) JOIN portions USING (through_date)
"""

GUARDRAIL_TESTS = f"""
    WITH usage AS (
        SELECT user_id, count(DISTINCT event_date) AS active_days,
            count(*) FILTER (gap = 0 OR gap > 1200) AS sessions,
            sum(gap) FILTER (gap < 1200) AS seconds, count(receiver_id) AS messages_sent
        FROM {GAPS} WHERE {period_filter_sql(TEST_WEEK)} GROUP BY user_id
    ), tested AS {_with_treated_flag(f"SELECT * FROM {TEST_PERIOD_UNITS} JOIN usage USING (user_id)")},
        long AS {unpivot_metrics_sql("tested", "active_days", "sessions", "seconds", "messages_sent")}
    SELECT metric, n_control, n_treatment, mean_control, mean_treatment, t, p_value
    FROM {welch_sql("long", "metric")}
"""

SEGMENT_TESTS = f"""
    WITH segments AS (
        SELECT dimension, dimension_value, exp_group = 2 AS treated, {LIKES_VIEWS_CTR}, ctr AS value
        FROM {unpivot_dimensions_sql(FEED, "os", "source", "country", "gender", "age")}
        WHERE {period_filter_sql(TEST_WEEK)} AND exp_group IN (1, 2)
        GROUP BY dimension, dimension_value, exp_group, user_id
    )
    SELECT dimension, dimension_value, n_control, n_treatment, t, df, p_value, p_adjusted, rejected
    FROM {benjamini_hochberg_sql(welch_sql("segments", "dimension, dimension_value"))}
"""

_DECILES = [decile / 10 for decile in range(1, 10)]

CTR_QUANTILE_SHIFT = f"""
    SELECT *, treatment_ctr - control_ctr AS shift
    FROM (
        SELECT {_PAIR_KEY}, unnest(range(10, 91, 10))::INTEGER AS "percent",
            unnest(quantile_cont(ctr, {_DECILES}) FILTER (NOT treated)) AS control_ctr,
            unnest(quantile_cont(ctr, {_DECILES}) FILTER (treated)) AS treatment_ctr
        FROM {_PAIRED_UNITS} WHERE ctr IS NOT NULL GROUP BY {_PAIR_KEY}
    )
"""

FEATURE_INTERACTIONS = f"""
    WITH cases AS (
        SELECT feature, exp_group = 2 AS treated, ctr AS value,
            EXISTS (
                SELECT 1 FROM feature_exposures e
                WHERE e.feature = f.feature AND e.user_id = u.user_id
                    AND exposed_at < DATE '{TEST_WEEK.last}' + 1
            ) AS exposed
        FROM (SELECT DISTINCT feature FROM feature_exposures WHERE feature IS NOT NULL) f
        LEFT JOIN {TEST_PERIOD_UNITS} u ON true
    ), effects AS (
        SELECT feature,
            coalesce(max(n_control + n_treatment) FILTER (exposed), 0) AS n_exposed,
            coalesce(max(n_control + n_treatment) FILTER (NOT exposed), 0) AS n_unexposed,
            max(mean_treatment - mean_control) FILTER (exposed) AS effect_exposed,
            max(mean_treatment - mean_control) FILTER (NOT exposed) AS effect_unexposed,
            (effect_exposed - effect_unexposed) / sqrt(nullif(
                max(noise_control + noise_treatment) FILTER (exposed)
                + max(noise_control + noise_treatment) FILTER (NOT exposed), 0)) AS z
        FROM {two_sample_moments_sql("cases", "feature, exposed")} GROUP BY feature
    )
    SELECT *, {two_sided_normal_p_sql("abs(z)")} AS p_value FROM effects
"""

GROUP_TRAFFIC = f"""
    WITH seen AS (
        SELECT user_id, time, min(exp_group) AS exp_group
        FROM feed_actions WHERE exp_group IS NOT NULL GROUP BY ALL
    )
    SELECT s.exp_group AS sender_group, r.exp_group AS receiver_group, count(*) AS messages,
        count(DISTINCT (m.user_id, m.receiver_id)) AS user_pairs,
        count(*) / sum(count(*)) OVER (PARTITION BY s.exp_group) AS share
    FROM (SELECT * FROM {MESSAGES} WHERE {period_filter_sql(TEST_WEEK)} AND receiver_id IS NOT NULL) m
    ASOF LEFT JOIN seen s ON m.user_id = s.user_id AND m.time >= s.time
    ASOF LEFT JOIN seen r ON m.receiver_id = r.user_id AND m.time >= r.time
    GROUP BY s.exp_group, r.exp_group
"""

REGISTRY_SCORECARD = f"""
    WITH listed AS (SELECT * FROM experiments LEFT JOIN {REGISTERED_UNITS} USING (experiment_id)),
        linear AS {_linearized_sql("listed", "experiment_id")},
        long AS {unpivot_metrics_sql("linear", "ctr", "likes", "views", "lin_likes")}
    SELECT experiment_id, metric, n_control, n_treatment, t, p_value, p_adjusted, rejected
    FROM {benjamini_hochberg_sql(welch_sql("long", "experiment_id, metric"), "experiment_id")}
"""

SAMPLE_RATIOS = f"""
    WITH sizes AS (
        SELECT experiment_id, count(*) FILTER (NOT treated) AS users_control,
            count(*) FILTER (treated) AS users_treatment,
            count(user_id) - count(DISTINCT user_id) AS users_in_both,
            (users_control - users_treatment) ^ 2 / nullif(count(user_id), 0) AS chi_square
        FROM experiments LEFT JOIN {REGISTERED_UNITS} USING (experiment_id) GROUP BY experiment_id
    )
    SELECT *, p_value < 0.05 AS mismatch
    FROM (SELECT *, {two_sided_normal_p_sql("sqrt(chi_square)")} AS p_value FROM sizes)
"""

EXPERIMENT_OVERLAPS = """
    WITH members AS (
        SELECT DISTINCT experiment_id, arm, user_id, time::DATE AS day
        FROM (
            SELECT *, unnest(['control', 'treatment']) AS arm,
                unnest([control_group, treatment_group]) AS exp_group
            FROM experiments
        ) JOIN feed_actions USING (exp_group)
        WHERE time::DATE >= start_date AND (end_date IS NULL OR time::DATE <= end_date)
    ), sizes AS (
        SELECT experiment_id, arm, count(DISTINCT user_id) AS arm_users FROM members GROUP BY ALL
    )
    SELECT own.experiment_id, own.arm, other.experiment_id AS other_id, arm_users,
        count(DISTINCT user_id) AS shared_users, shared_users / arm_users AS share,
        min(day) AS first_date, max(day) AS last_date
    FROM members own JOIN sizes USING (experiment_id, arm) JOIN members other USING (user_id, day)
    WHERE other.arm = 'treatment' AND other.experiment_id <> own.experiment_id
    GROUP BY 1, 2, 3, 4
"""
