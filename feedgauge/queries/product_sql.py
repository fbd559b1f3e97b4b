"""DuckDB reference SQL for the queries in ``product``. Sketch-based estimates are not covered."""

from __future__ import annotations

from string import Formatter

from feedgauge.plans.reports import APP_SUMMARY_TEMPLATE, FEED_SUMMARY_TEMPLATE
from feedgauge.queries.loads_sql import involvement_sql
from feedgauge.queries.shared_sql import (
    ACTIONS,
    AS_OF,
    FEED,
    GAPS,
    LAST_TWO_DAYS,
    LAST_WEEK,
    LIKES_VIEWS,
    LIKES_VIEWS_CTR,
    MESSAGES,
    YESTERDAY,
    unpivot_dimensions_sql,
    unpivot_metrics_sql,
    round_half_even_sql,
    period_filter_sql,
)

_IS_MESSAGE = "action NOT IN ('like', 'view')"


def _template_to_sql(template: str) -> str:
    return " || ".join(
        f"'{literal}'" + (f" || coalesce({column}::VARCHAR, 'n/a')" if column else "")
        for literal, column, _, _ in Formatter().parse(template)
    )


def _feed_counts_sql(day: object) -> str:
    return f"""(
        SELECT count(DISTINCT user_id) AS dau, {LIKES_VIEWS_CTR}
        FROM {FEED} WHERE event_date = DATE '{day}'
    )"""


def _involvement_summary_sql(predicate: str) -> str:
    return f"""
        SELECT count(*) AS all_users, count(*) FILTER (involvement = 1) AS superactive,
            {round_half_even_sql("superactive / nullif(all_users, 0) * 100")} AS superactive_pct,
            {round_half_even_sql("median(involvement)")} AS median_involvement
        FROM {involvement_sql(predicate)}
    """


def service_mix_sql(predicate: str) -> str:
    """Build SQL for the daily service mix of the actions matching ``predicate``."""
    return f"""
        SELECT event_date, count(*) AS app_users, sum(own_actions)::BIGINT AS actions,
            {round_half_even_sql("actions / app_users")} AS actions_per_user,
            count(*) FILTER (messages > 0 AND views > 0) AS both_users,
            {round_half_even_sql("both_users / app_users * 100")} AS both_pct,
            count(*) FILTER (messages > 0 AND views = 0) AS messenger_only_users,
            {round_half_even_sql("messenger_only_users / app_users * 100")} AS messenger_only_pct
        FROM (
            SELECT event_date, user_id, count(action) AS own_actions, {LIKES_VIEWS},
                count(*) FILTER ({_IS_MESSAGE}) AS messages
            FROM {ACTIONS} WHERE {predicate} GROUP BY ALL
        ) GROUP BY event_date
    """


FEED_REPORT = f"""
    SELECT *, {_template_to_sql(FEED_SUMMARY_TEMPLATE)} AS summary
    FROM (
        SELECT DATE '{YESTERDAY.last}' AS report_date, d.dau, d.likes, d.views,
            {round_half_even_sql("d.ctr * 100")} AS ctr,
            {round_half_even_sql("d.dau / nullif(e.dau, 0) * 100")} AS dau_ratio,
            {round_half_even_sql("d.likes / nullif(e.likes, 0) * 100")} AS likes_ratio,
            {round_half_even_sql("d.views / nullif(e.views, 0) * 100")} AS views_ratio,
            {round_half_even_sql(round_half_even_sql("d.ctr * 100") + " / nullif(e.ctr * 100, 0) * 100")} AS ctr_ratio
        FROM {_feed_counts_sql(LAST_TWO_DAYS.last)} d
        POSITIONAL JOIN {_feed_counts_sql(LAST_TWO_DAYS.first)} e
    )
"""

APP_REPORT = f"""
    SELECT *, {_template_to_sql(APP_SUMMARY_TEMPLATE)} AS summary
    FROM (
        SELECT DATE '{YESTERDAY.last}' AS report_date, *
        FROM ({_involvement_summary_sql(f"event_date <= DATE '{AS_OF}'")})
    ) POSITIONAL JOIN (
        SELECT coalesce(max(app_users), 0) AS app_users, max(actions_per_user) AS actions_per_user,
            max(both_pct) AS both_pct, max(messenger_only_pct) AS messenger_only_pct
        FROM ({service_mix_sql(period_filter_sql(YESTERDAY))})
    )
"""

FEED_AUDIENCE = f"""
    SELECT event_date, count(DISTINCT user_id) AS feed_users, {LIKES_VIEWS},
        {round_half_even_sql("likes / nullif(views, 0) * 100")} AS ctr,
        {round_half_even_sql("likes / feed_users")} AS likes_per_user,
        {round_half_even_sql("views / feed_users")} AS views_per_user
    FROM {FEED} WHERE {period_filter_sql(LAST_WEEK)} GROUP BY event_date
"""

CTR_CHANGE_BREAKDOWN = f"""
    WITH segments AS (
        SELECT dimension, dimension_value,
            count(*) FILTER (NOT {period_filter_sql(YESTERDAY)} AND action = 'like') AS earlier_likes,
            count(*) FILTER (NOT {period_filter_sql(YESTERDAY)} AND action = 'view') AS earlier_views,
            count(*) FILTER ({period_filter_sql(YESTERDAY)} AND action = 'like') AS later_likes,
            count(*) FILTER ({period_filter_sql(YESTERDAY)} AND action = 'view') AS later_views
        FROM {unpivot_dimensions_sql(FEED, "os", "source", "country", "exp_group")}
        WHERE {period_filter_sql(LAST_TWO_DAYS)} GROUP BY ALL
    ), rates AS (
        SELECT segments, nullif(sum(earlier_views) OVER whole, 0) AS v0,
            nullif(sum(later_views) OVER whole, 0) AS v1,
            (sum(earlier_likes) OVER whole / v0 + sum(later_likes) OVER whole / v1) / 2 AS overall,
            coalesce(list_avg([earlier_likes / nullif(earlier_views, 0),
                later_likes / nullif(later_views, 0)]), 0) AS own,
            later_views / v1 - earlier_views / v0 AS growth,
            later_likes / v1 - earlier_likes / v0 AS contribution
        FROM segments WINDOW whole AS (PARTITION BY dimension)
    )
    SELECT unnest(segments), 100 * (contribution - growth * own) AS rate_effect,
        100 * growth * (own - overall) AS mix_effect
    FROM rates
"""

USER_DAY_ACTIONS = f"""
    SELECT event_date, user_id, {LIKES_VIEWS}, count(*) FILTER ({_IS_MESSAGE}) AS messages
    FROM {ACTIONS} GROUP BY ALL
"""

SERVICE_MIX = service_mix_sql(period_filter_sql(LAST_TWO_DAYS))

SESSION_ACTIVITY = f"""
    SELECT event_date, count(DISTINCT user_id) AS app_users,
        count(*) FILTER (gap = 0 OR gap > 1200) AS sessions,
        {round_half_even_sql("sessions / app_users")} AS sessions_per_user,
        {round_half_even_sql("sum(gap) FILTER (gap < 1200) / 60", scale=10)} AS minutes,
        {round_half_even_sql("sum(gap) FILTER (gap < 1200) / 60 / app_users / 60")} AS hours_per_user,
        count(*) FILTER ({_IS_MESSAGE}) AS messages,
        {round_half_even_sql("messages / app_users")} AS messages_per_user
    FROM {GAPS} WHERE {period_filter_sql(LAST_WEEK)} GROUP BY event_date
"""

_UNPIVOTED_FEED_METRICS = unpivot_metrics_sql(
    "feed", "dau", "likes", "views", "ctr", "likes_per_user", "views_per_user"
)
_UNPIVOTED_APP_METRICS = unpivot_metrics_sql(
    "app",
    "messages",
    "sessions",
    "minutes",
    "messages_per_user",
    "sessions_per_user",
    "hours_per_user",
)

METRIC_SERIES = f"""
    WITH feed AS (SELECT *, feed_users AS dau FROM ({FEED_AUDIENCE})), app AS ({SESSION_ACTIVITY})
    SELECT metric, event_date, strftime(event_date, '%d-%m') AS date_label, value AS metric_value,
        row_number() OVER (PARTITION BY metric ORDER BY event_date DESC) <= 3 AS annotated
    FROM ({_UNPIVOTED_FEED_METRICS} UNION ALL BY NAME {_UNPIVOTED_APP_METRICS})
"""

HOURLY_DEVIATION = f"""
    WITH grid AS (
        SELECT hour_start, unnest(['iOS', 'Android']) AS os
        FROM range(DATE '{LAST_WEEK.first}' - 7, DATE '{AS_OF}', INTERVAL 1 HOUR) hours(hour_start)
    ), counts AS (
        SELECT hour_start, os, count(DISTINCT user_id) AS users, {LIKES_VIEWS}
        FROM grid LEFT JOIN (SELECT *, date_trunc('hour', time) AS hour_start FROM feed_actions)
            USING (hour_start, os)
        GROUP BY ALL
    ), long AS {unpivot_metrics_sql("counts", "users", "views", "likes")}
    SELECT h.hour_start, h.os, h.metric, h.value::BIGINT AS metric_value,
        avg(b.value) AS baseline_mean, stddev_samp(b.value) AS baseline_sd,
        if(min(b.value) < max(b.value), (h.value - baseline_mean) / baseline_sd, NULL) AS z
    FROM long h JOIN long b ON h.os = b.os AND h.metric = b.metric
        AND hour(h.hour_start) = hour(b.hour_start)
        AND date_diff('day', b.hour_start, h.hour_start) BETWEEN 1 AND 7
    WHERE h.hour_start >= DATE '{LAST_WEEK.first}'
    GROUP BY h.hour_start, h.os, h.metric, h.value
"""

SESSION_STARTS = f"""
    SELECT user_id, moment AS time, action, previous_time, gap / 60 AS gap_minutes,
        gap = 0 OR gap > 1200 AS session_start
    FROM {GAPS} WHERE {period_filter_sql(LAST_WEEK)}
"""

SESSIONS = f"""
    SELECT user_id, event_date, session_no, min(moment) AS started_at, max(moment) AS ended_at,
        count(*) AS actions, coalesce(sum(gap) FILTER (gap < 1200), 0)::BIGINT AS active_seconds
    FROM (
        SELECT *, count(*) FILTER (gap = 0 OR gap > 1200)
            OVER (PARTITION BY user_id, event_date ORDER BY step) AS session_no
        FROM {GAPS}
    ) GROUP BY ALL
"""

GAP_QUANTILES = f"""
    SELECT event_date, unnest([25, 50, 75, 90, 95, 98]) AS "percent", count(*) AS n,
        unnest(quantile_cont(gap, [0.25, 0.5, 0.75, 0.9, 0.95, 0.98])) AS estimate
    FROM {GAPS} WHERE step > 1 GROUP BY event_date
"""

SESSIONS_BY_TIMEOUT = f"""
    SELECT event_date, limit_minutes,
        count(*) FILTER (gap = 0 OR gap > 60 * limit_minutes) AS sessions,
        (sum(gap) FILTER (gap < 60 * limit_minutes))::BIGINT AS active_seconds
    FROM (SELECT *, unnest([5, 10, 20, 30, 60]) AS limit_minutes FROM {GAPS}) GROUP BY ALL
"""

INVOLVEMENT_SUMMARY = _involvement_summary_sql("true")

USER_INVOLVEMENT = (
    f"SELECT *, involvement = 1 AS superactive FROM {involvement_sql('true')}"
)

ROLLING_AUDIENCE = f"""
    WITH visits AS (
        SELECT DISTINCT unnest([service, 'app']) AS service, event_date AS visit, user_id
        FROM {ACTIONS}
    )
    SELECT service, event_date,
        count(DISTINCT user_id) FILTER (visit = event_date) AS dau,
        count(DISTINCT user_id) FILTER (visit > event_date - 7) AS wau,
        count(DISTINCT user_id) AS mau, dau / mau AS stickiness
    FROM (SELECT DISTINCT service, visit AS event_date FROM visits) JOIN visits USING (service)
    WHERE visit BETWEEN event_date - 27 AND event_date GROUP BY service, event_date
"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_date, source) AS cohort_users
        FROM (
            SELECT DISTINCT ON (user_id) user_id, event_date AS cohort_date, source
            FROM {FEED} ORDER BY user_id, time, source NULLS LAST
        )
    )
    SELECT cohort_date, members.source, (event_date - cohort_date)::INTEGER AS day_offset,
        cohort_users, count(DISTINCT user_id) AS active_users,
        active_users / cohort_users AS retention
    FROM members JOIN {FEED} USING (user_id) GROUP BY 1, 2, 3, 4
"""

WEEKLY_FLOW = f"""
    WITH weeks AS (
        SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week_start FROM {ACTIONS}
    )
    SELECT w.week_start, count(*) AS active_users,
        count(*) FILTER (w.week_start = first_week) AS new_users,
        count(earlier.user_id) AS retained_users,
        active_users - new_users - retained_users AS returned_users,
        (SELECT count(*) FROM weeks e WHERE e.week_start = w.week_start - 7)
            - retained_users AS gone_users
    FROM (SELECT *, min(week_start) OVER (PARTITION BY user_id) AS first_week FROM weeks) w
    LEFT JOIN weeks earlier ON earlier.user_id = w.user_id AND earlier.week_start = w.week_start - 7
    GROUP BY w.week_start
"""

TOP_POSTS = f"""
    SELECT event_date,
        (row_number() OVER (PARTITION BY event_date ORDER BY views DESC, post_id))::INTEGER
            AS post_rank,
        post_id, views, viewers, likes, ctr
    FROM (
        SELECT event_date, post_id, {LIKES_VIEWS_CTR},
            count(DISTINCT user_id) FILTER (action = 'view') AS viewers
        FROM {FEED} WHERE post_id IS NOT NULL GROUP BY event_date, post_id
    ) WHERE views > 0 QUALIFY post_rank <= 10
"""

LIKES_AFTER_VIEWS = f"""
    SELECT event_date, count(*) AS likes, count(delay) AS matched,
        count(*) - count(delay) AS unmatched, median(delay) AS median_delay, max(delay) AS max_delay
    FROM (
        SELECT l.event_date, date_diff('second', v.time, l.time) AS delay
        FROM (SELECT * FROM {FEED} WHERE action = 'like') l
        ASOF LEFT JOIN (SELECT * FROM feed_actions WHERE action = 'view') v
            ON l.user_id = v.user_id AND l.post_id = v.post_id AND l.time >= v.time
    ) GROUP BY event_date
"""

RECEIVED_MESSAGES = f"""
    SELECT event_date, receiver_id, count(*) AS messages_received,
        count(DISTINCT user_id) AS users_received,
        EXISTS (
            SELECT 1 FROM {MESSAGES} s
            WHERE s.event_date = m.event_date AND s.user_id = m.receiver_id
        ) AS also_sent
    FROM {MESSAGES} m WHERE receiver_id IS NOT NULL GROUP BY event_date, receiver_id
"""

REPLY_TIMES = f"""
    WITH sent AS (
        SELECT event_date, user_id, receiver_id, date_trunc('second', time) AS moment
        FROM {MESSAGES} WHERE receiver_id <> user_id
    )
    SELECT m.event_date, count(*) AS messages, count(a.moment) AS answered,
        answered / messages AS answered_share,
        median(date_diff('second', m.moment, a.moment)) AS median_seconds
    FROM sent m ASOF LEFT JOIN sent a
        ON m.user_id = a.receiver_id AND m.receiver_id = a.user_id AND m.moment < a.moment
    GROUP BY m.event_date
"""

CONVERSATION_COMPONENTS = """
    WITH RECURSIVE links AS (
        SELECT user_id, receiver_id AS partner FROM message_actions WHERE user_id <> receiver_id
        INTERSECT SELECT receiver_id, user_id FROM message_actions
    ), everyone AS (
        SELECT user_id FROM message_actions
        UNION SELECT receiver_id FROM message_actions WHERE receiver_id IS NOT NULL
    ), labels(user_id, component_id) USING KEY (user_id) AS (
        SELECT user_id, user_id FROM everyone
        UNION ALL
        SELECT links.partner, min(labels.component_id)
        FROM labels JOIN links USING (user_id)
        JOIN recurring.labels known ON known.user_id = links.partner
        WHERE labels.component_id < known.component_id GROUP BY links.partner
    )
    SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
        (SELECT count(*) FROM links WHERE links.user_id = labels.user_id) AS partners
    FROM labels
"""

FIRST_WEEK_FUNNEL = f"""
    WITH events AS (SELECT *, date_trunc('second', time) AS moment FROM {ACTIONS}),
    users AS (SELECT user_id, min(moment) AS start FROM events GROUP BY 1),
    viewed AS (SELECT user_id, min(moment) AS moment FROM events WHERE action = 'view' GROUP BY 1),
    liked AS (
        SELECT user_id, min(e.moment) AS moment FROM events e JOIN viewed USING (user_id)
        WHERE action = 'like' AND e.moment >= viewed.moment GROUP BY 1
    ), wrote AS (
        SELECT DISTINCT user_id, e.moment, receiver_id FROM events e JOIN liked USING (user_id)
        WHERE receiver_id <> user_id AND e.moment >= liked.moment
    ), reached AS (
        SELECT 1 AS step_no, * FROM viewed
        UNION ALL SELECT 2, * FROM liked
        UNION ALL SELECT 3, user_id, min(moment) FROM wrote GROUP BY user_id
        UNION ALL SELECT 4, w.user_id, min(e.moment) FROM wrote w JOIN events e
            ON e.user_id = w.receiver_id AND e.receiver_id = w.user_id AND e.moment > w.moment
        GROUP BY w.user_id
    )
    SELECT start::DATE AS cohort_date, s.step_no, count(*) AS cohort_users, count(moment) AS users,
        count(moment) / count(*) AS conversion,
        median(date_diff('second', start, moment)) AS median_seconds
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no FROM users) s
    LEFT JOIN reached r ON r.user_id = s.user_id AND r.step_no = s.step_no
        AND moment < start + INTERVAL 168 HOUR
    GROUP BY 1, 2
"""
