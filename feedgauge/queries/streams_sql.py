"""DuckDB reference SQL for the output of the ``streams`` queries once all input is processed."""

from feedgauge.queries.experiments_sql import REGISTERED_UNITS
from feedgauge.queries.loads_sql import slices_sql
from feedgauge.queries.product_sql import service_mix_sql
from feedgauge.queries.shared_sql import FEED, GAPS, LIKES_VIEWS, round_half_even_sql

DAILY_FEED_KPIS = f"""
    SELECT event_date, count(DISTINCT user_id) AS dau, {LIKES_VIEWS},
        {round_half_even_sql("likes / nullif(views, 0) * 100")} AS ctr
    FROM {FEED} GROUP BY event_date
"""

DAILY_SERVICE_MIX = f"""
    SELECT event_date, app_users, actions, both_users, messenger_only_users
    FROM ({service_mix_sql("true")})
"""

USER_DAY_SESSIONS = f"""
    SELECT user_id, event_date, count(*) AS actions,
        count(*) FILTER (gap = 0 OR gap > 1200) AS sessions,
        (sum(gap) FILTER (gap < 1200))::BIGINT AS active_seconds
    FROM {GAPS} GROUP BY ALL
"""

ARM_TOTALS = f"""
    SELECT experiment_id, if(treated, 'treatment', 'control') AS arm, count(*) AS users,
        sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
        sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(ctr) AS mean_ctr
    FROM {REGISTERED_UNITS} GROUP BY experiment_id, treated
"""

DISTINCT_EVENTS = """
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at FROM feed_actions GROUP BY ALL
"""

ALL_SLICES = slices_sql("true")
