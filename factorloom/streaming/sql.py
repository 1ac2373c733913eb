"""DuckDB reference queries for each streaming job's output once its feeds are fully processed."""

from factorloom.plans.history.sql import BAR_VALUE_COLUMNS
from factorloom.plans.market.sql import MARKET_CTES
from factorloom.plans.portfolio.sql import POSITION_CTES

STREAM_HISTORY_UPSERT_SQL = f"""
WITH {MARKET_CTES}
SELECT dt, trade_code, row_id, {BAR_VALUE_COLUMNS}, loaded_at FROM last_versions
"""

STREAM_FEED_MONITOR_SQL = """
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (dt < loaded_at::DATE) AS late_rows,
       count(*) FILTER (dt IS NULL OR trade_code IS NULL OR coalesce(close_price, 0) <= 0)
       AS unusable_rows,
       max(loaded_at::DATE - dt)::INT AS max_delay_days
FROM marketinfo GROUP BY 1
"""

STREAM_LIMIT_UP_ALERTS_SQL = f"""
WITH {MARKET_CTES}
SELECT dt, trade_code, close_price, limit_price FROM bars WHERE main_board AND limit_up
"""

STREAM_ROLLING_FACTORS_SQL = f"""
WITH {MARKET_CTES}
SELECT trade_code, dt, close_price, c / lag(c, 20) OVER stock - 1 AS alpha_003,
       CASE WHEN bar_no > 20 THEN stddev_samp(r) OVER recent END AS alpha_023,
       CASE WHEN bar_no >= 20 THEN c / max(c) OVER recent - 1 END AS alpha_103
FROM bars
WINDOW stock AS (PARTITION BY trade_code ORDER BY dt),
       recent AS (PARTITION BY trade_code ORDER BY dt ROWS 19 PRECEDING)
QUALIFY lead(dt) OVER stock IS NULL
"""

STREAM_EXECUTION_CHECK_SQL = f"""
WITH {POSITION_CTES}
SELECT strategy_id, exec_date, p.trade_code, weight,
       CASE WHEN dt IS NULL THEN 'no_bar' WHEN limit_up THEN 'limit_up' ELSE 'buyable' END
       AS status,
       close_price
FROM positions p LEFT JOIN bars b ON b.trade_code = p.trade_code AND dt = exec_date
"""
