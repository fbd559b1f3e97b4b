"""DuckDB reference SQL for the queries in ``loads``."""

from __future__ import annotations

from feedgauge.queries.shared_sql import (
    AA_WEEK,
    ACTIONS,
    AS_OF,
    FEED,
    LAST_WEEK,
    MESSAGES,
    YESTERDAY,
    unpivot_dimensions_sql,
    period_filter_sql,
)

_COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in _COUNTERS)
_IS_CLOSED_DAY = f"event_date < DATE '{AS_OF}'"
_IS_LATE = "loaded_at > event_date + INTERVAL 33 HOUR"


def _feed_user_days_sql(predicate: str) -> str:
    return f"""
        SELECT event_date, user_id, gender, age, os,
            count(post_id) FILTER (action = 'view') AS views,
            count(post_id) FILTER (action = 'like') AS likes
        FROM {FEED} WHERE {predicate} GROUP BY ALL
    """


def _messenger_user_days_sql(predicate: str) -> str:
    return f"""
        SELECT sent.*, coalesce(messages, 0) AS messages_received,
            coalesce(senders, 0) AS users_received
        FROM (
            SELECT event_date, user_id, gender, age, os,
                count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
            FROM {MESSAGES} WHERE {predicate} GROUP BY ALL
        ) sent LEFT JOIN (
            SELECT event_date, receiver_id, count(*) AS messages, count(DISTINCT user_id) AS senders
            FROM {MESSAGES} WHERE {predicate} GROUP BY ALL
        ) received ON sent.event_date = received.event_date AND user_id = receiver_id
    """


def _user_days_sql(predicate: str) -> str:
    return f"""(
        WITH viewed AS ({_feed_user_days_sql(predicate)}), wrote AS ({_messenger_user_days_sql(predicate)})
        SELECT
            coalesce(v.event_date, w.event_date) AS event_date,
            coalesce(v.user_id, w.user_id) AS user_id,
            coalesce(v.gender, w.gender) AS gender,
            coalesce(v.age, w.age) AS age,
            coalesce(v.os, w.os) AS os,
            {", ".join(f"coalesce({name}, 0) AS {name}" for name in _COUNTERS)}
        FROM viewed v FULL JOIN wrote w
            ON v.event_date = w.event_date AND v.user_id = w.user_id
            AND v.gender IS NOT DISTINCT FROM w.gender
            AND v.age IS NOT DISTINCT FROM w.age
            AND v.os IS NOT DISTINCT FROM w.os
    )"""


def slices_sql(predicate: str) -> str:
    """Return SQL that aggregates the log rows matching ``predicate`` into slices."""
    return f"""
        WITH user_days AS {_user_days_sql(predicate)}
        SELECT event_date, dimension, dimension_value, {_SUMS}
        FROM {unpivot_dimensions_sql("user_days", "gender", "os", "age")} GROUP BY ALL
    """


def _parse_export_sql(
    table: str, required_columns: tuple[str, ...], **column_types: str
) -> str:
    rules_by_type = {
        "BIGINT": "regexp_full_match({0}, '-?[0-9]+')",
        "INTEGER": "regexp_full_match({0}, '-?[0-9]+')",
        "TIMESTAMP": "strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0} "
        "AND length({0}) = 19 AND {0} >= '1970'",
        "VARCHAR": "true",
    }
    reject_cases, select_exprs = [], []
    for position, (name, sql_type) in enumerate(column_types.items(), start=1):
        raw_field = f"parts[{position}]"
        rule = (
            "{0} IN ('view', 'like')" if name == "action" else rules_by_type[sql_type]
        )
        is_valid = f"({rule.format(raw_field)} AND try_cast({raw_field} AS {sql_type}) IS NOT NULL)"
        if name not in required_columns:
            is_valid = f"({is_valid} OR {raw_field} = '\\N')"
        reject_cases.append(f"WHEN {is_valid} IS NOT TRUE THEN '{name}'")
        select_exprs.append(
            f"try_cast(if(reject_reason IS NULL, nullif({raw_field}, '\\N'), NULL) AS {sql_type}) AS {name}"
        )
    return f"""
        SELECT line_id, {", ".join(select_exprs)}, reject_reason
        FROM (
            SELECT line_id, string_split(line, chr(9)) AS parts,
                CASE WHEN len(parts) IS DISTINCT FROM {len(column_types)} THEN 'fields'
                {" ".join(reject_cases)} END AS reject_reason
            FROM {table}
        )
    """


def involvement_sql(predicate: str) -> str:
    """Return SQL for per-user involvement metrics over the actions matching ``predicate``."""
    return f"""(
        SELECT user_id, min(time) AS first_use, max(time) AS last_use,
            (max(event_date) - min(event_date) + 1)::INTEGER AS usage_days,
            count(DISTINCT event_date)::INTEGER AS active_days,
            active_days / usage_days AS involvement
        FROM {ACTIONS} WHERE {predicate} GROUP BY user_id
    )"""


def _defect_counts_sql(
    log_name: str, relation: str, target_column: str, is_invalid_action: str
) -> str:
    return f"""
        SELECT '{log_name}' AS log_name, event_date, count(*) AS row_count,
            row_count - (
                SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {relation}) events
                WHERE events.event_date = l.event_date
            ) AS repeated_rows,
            count(*) FILTER ({_IS_LATE}) AS late_rows,
            count(*) FILTER ({target_column} IS NULL) AS no_target_rows,
            count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL) AS no_attribute_rows,
            count(*) FILTER ({is_invalid_action}) AS odd_action_rows,
            count(DISTINCT user_id) FILTER (attribute_sets > 1) AS split_users
        FROM (
            SELECT *, count(DISTINCT (gender, age, os))
                OVER (PARTITION BY event_date, user_id) AS attribute_sets
            FROM {relation}
        ) l GROUP BY event_date
    """


YESTERDAYS_SLICES = slices_sql(period_filter_sql(YESTERDAY))

CLOSED_DAYS_SLICES = slices_sql(_IS_CLOSED_DAY)

SLICES_CHANGED_BY_LATE_ROWS = f"""
    WITH final AS ({CLOSED_DAYS_SLICES}), early AS ({slices_sql(f"{_IS_CLOSED_DAY} AND NOT {_IS_LATE}")})
    SELECT *, if(EXISTS (
        SELECT 1 FROM early WHERE early.event_date = d.event_date AND early.dimension = d.dimension
            AND early.dimension_value IS NOT DISTINCT FROM d.dimension_value
    ), 'changed', 'added') AS change_type
    FROM (SELECT * FROM final EXCEPT SELECT * FROM early) d
"""

MORNING_OUTPUT_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS output_name, count(*) AS row_count,
        min(event_date) AS first_date, max(event_date) AS last_date FROM ({query})"""
    for name, query in {
        "slices": YESTERDAYS_SLICES,
        "feed_report": f"SELECT DATE '{YESTERDAY.last}' AS event_date",
        "app_report": f"SELECT DATE '{YESTERDAY.last}' AS event_date",
        "feed_series": f"SELECT DISTINCT event_date FROM {FEED} WHERE {period_filter_sql(LAST_WEEK)}",
        "app_series": f"SELECT DISTINCT event_date FROM {ACTIONS} WHERE {period_filter_sql(LAST_WEEK)}",
    }.items()
)

FEED_USER_DAYS = _feed_user_days_sql("true")

MESSENGER_USER_DAYS = _messenger_user_days_sql("true")

USER_DAYS = f"SELECT * FROM {_user_days_sql('true')}"

ATTRIBUTE_CUBE = f"""
    SELECT event_date,
        ['gender+os+age', 'gender+os', 'gender+age', 'gender', 'os+age', 'os', 'age', 'all']
            [grouping(gender, os, age) + 1] AS dimensions,
        gender, os, age, count(DISTINCT user_id) AS users, {_SUMS}
    FROM {_user_days_sql(period_filter_sql(LAST_WEEK))} GROUP BY event_date, CUBE (gender, os, age)
"""

CLASSIFIED_ACTIONS = f"""
    SELECT user_id, time, event_date, action,
        CASE WHEN action IN ('like', 'view') THEN action
            WHEN action IS NOT NULL THEN 'message' END AS kind
    FROM {ACTIONS}
"""

MERGED_INVOLVEMENT = f"""
    SELECT final.*,
        CASE WHEN early.user_id IS NULL THEN 'inserted'
            WHEN final = early THEN 'unchanged' ELSE 'updated' END AS change_type
    FROM {involvement_sql("true")} final
    LEFT JOIN {involvement_sql(f"loaded_at < DATE '{YESTERDAY.first}'")} early
        ON final.user_id = early.user_id
"""

PARSED_FEED_EXPORT = _parse_export_sql(
    "feed_export",
    ("user_id", "action", "time"),
    user_id="BIGINT",
    post_id="BIGINT",
    action="VARCHAR",
    time="TIMESTAMP",
    gender="INTEGER",
    age="INTEGER",
    os="VARCHAR",
    country="VARCHAR",
    source="VARCHAR",
    exp_group="INTEGER",
)

PARSED_MESSAGE_EXPORT = _parse_export_sql(
    "message_export",
    ("user_id", "time"),
    user_id="BIGINT",
    receiver_id="BIGINT",
    time="TIMESTAMP",
    gender="INTEGER",
    age="INTEGER",
    os="VARCHAR",
)

USERS_BY_COUNTRY = f"""
    SELECT exp_group, country, count(DISTINCT user_id) AS users, count(*) AS actions
    FROM {FEED}
    WHERE {period_filter_sql(AA_WEEK)} AND exp_group IN (2, 3)
        AND (country IS NULL OR country <> 'Isle d''Orvane')
    GROUP BY ALL
"""

LOG_DEFECTS = f"""
    {_defect_counts_sql("feed", FEED, "post_id", "action IS NULL OR action NOT IN ('like', 'view')")}
    UNION ALL
    {_defect_counts_sql("message", MESSAGES, "receiver_id", "false")}
"""

MESSAGE_RECONCILIATION = f"""
    WITH senders AS (
        SELECT event_date, user_id AS receiver_id, count(DISTINCT (gender, age, os)) AS k
        FROM {MESSAGES} GROUP BY event_date, user_id
    )
    SELECT event_date, count(receiver_id) AS sent,
        count(receiver_id) FILTER (k IS NULL) AS uncredited,
        count(DISTINCT receiver_id) FILTER (k IS NULL) AS silent_receivers,
        coalesce(sum(k - 1), 0)::BIGINT AS overcredited,
        coalesce(sum(k), 0)::BIGINT AS credited
    FROM {MESSAGES} LEFT JOIN senders USING (event_date, receiver_id) GROUP BY event_date
"""

_TRACKED_ATTRIBUTES = ("gender", "age", "os", "country", "source", "exp_group")
_FORWARD_FILLED_ATTRIBUTES = ", ".join(
    f"{name} := last_value(min({name}) IGNORE NULLS) OVER own"
    for name in _TRACKED_ATTRIBUTES
)

ATTRIBUTE_PERIODS = f"""
    WITH states AS (
        SELECT user_id, time, struct_pack({_FORWARD_FILLED_ATTRIBUTES}) AS state
        FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions)
        GROUP BY user_id, time WINDOW own AS (PARTITION BY user_id ORDER BY time)
    ), starts AS (
        FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY time)
    )
    SELECT user_id, time AS valid_from,
        lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to, state.*
    FROM starts
"""
