"""DuckDB reference SQL for the exact columns of ``models`` queries. Fitted values are excluded."""

from feedgauge.queries.shared_sql import (
    ACTIONS,
    FEED,
    LAST_WEEK,
    LIKES_VIEWS,
    period_filter_sql,
)

USER_USAGE = f"""
    SELECT user_id, count(*) FILTER (action = 'view') AS views,
        count(*) FILTER (action = 'like') AS likes,
        count(*) FILTER (service = 'messenger') AS messages,
        count(DISTINCT event_date)::INTEGER AS active_days
    FROM {ACTIONS} GROUP BY user_id
"""

BASELINE_CTR = f"""
    WITH past AS (
        SELECT user_id, {LIKES_VIEWS}
        FROM {FEED} WHERE event_date < DATE '{LAST_WEEK.first}' GROUP BY user_id
    )
    SELECT target.*,
        (coalesce(past.likes, 0) + 5 * (SELECT sum(likes) / nullif(sum(views), 0) FROM past))
            / (coalesce(past.views, 0) + 5) AS baseline_ctr
    FROM (SELECT user_id, {LIKES_VIEWS} FROM {FEED} WHERE {period_filter_sql(LAST_WEEK)} GROUP BY ALL) target
    LEFT JOIN past USING (user_id) WHERE target.views > 0
"""
