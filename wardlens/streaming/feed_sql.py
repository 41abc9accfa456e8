"""Reference SQL for the :mod:`wardlens.streaming.feed` tables after all input is processed."""

from wardlens.plans.sheet_sql import FEED_CTE, PACKED_ROW, cells
from wardlens.schema import MEASURES, VISIT

_ORDER_BY_LATEST = "ORDER BY recorded_at DESC, message_id DESC"

CURRENT_WINDOWS = f"""
    WITH {FEED_CTE}
    SELECT message_id, {PACKED_ROW}, count(*) OVER (PARTITION BY {VISIT}, time_window) AS n_versions
    FROM feed QUALIFY row_number() OVER (PARTITION BY {VISIT}, time_window {_ORDER_BY_LATEST}) = 1"""

LAST_KNOWN_MEASURES = f"""
    WITH {FEED_CTE}
    SELECT {VISIT}, column_name, value, message_id
    FROM {cells("feed", MEASURES, f"{VISIT}, recorded_at, message_id")}
    WHERE ends_with(column_name, '_mean') AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {VISIT}, column_name {_ORDER_BY_LATEST}) = 1"""

ICU_ENTRIES = f"""
    SELECT {VISIT}, message_id, recorded_at, time_window,
           bool_or(time_window = '0-2') OVER (PARTITION BY {VISIT}) AS is_early
    FROM window_feed WHERE icu = 1
    QUALIFY row_number() OVER (PARTITION BY {VISIT} ORDER BY recorded_at, message_id) = 1"""

DAILY_MISSING_COUNTS = f"""
    WITH {FEED_CTE}
    SELECT recorded_at::DATE AS recorded_on, column_name, count(*) AS n_messages,
           count(*) - count(value) AS n_missing, n_missing / n_messages AS missing_share
    FROM {cells("feed", MEASURES, "recorded_at")} GROUP BY recorded_on, column_name"""
