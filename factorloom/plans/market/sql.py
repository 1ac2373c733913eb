"""DuckDB reference queries for the market jobs, and CTEs shared with other queries."""

MAIN_BOARD = "(trade_code LIKE '60%.SH' OR trade_code LIKE '00%.SZ')"

# Shared CTEs: ``bars`` with commonly used derived columns, ``today`` and ``rebalances``.
MARKET_CTES = f"""
last_versions AS (
    SELECT * FROM marketinfo
    WHERE dt IS NOT NULL AND trade_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, trade_code ORDER BY row_id DESC) = 1
),
usable AS (
    SELECT * EXCLUDE (remark), close_price::DOUBLE AS c,
           lag(close_price) OVER stock AS prev_close,
           row_number() OVER stock AS bar_no
    FROM last_versions WHERE close_price > 0
    WINDOW stock AS (PARTITION BY trade_code ORDER BY dt)
),
bars AS (
    SELECT *, c / prev_close::DOUBLE - 1 AS r,
           round(prev_close * CASE WHEN trade_code LIKE '30%.SZ' OR trade_code LIKE '68%.SH'
                                   THEN 1.2 ELSE 1.1 END, 2)::DECIMAL(13, 2) AS limit_price,
           coalesce(close_price >= limit_price, false) AS limit_up,
           {MAIN_BOARD} AS main_board,
           main_board AND NOT EXISTS (
               SELECT 1 FROM st_periods s
               WHERE s.trade_code = usable.trade_code AND s.start_dt <= usable.dt
                 AND usable.dt <= coalesce(s.end_dt, DATE '9999-12-31')
           ) AS eligible
    FROM usable
),
today AS (SELECT max(dt) AS dt FROM usable),
days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS day_no FROM trade_calendar),
rebalances AS (
    SELECT *, lead(exec_date) OVER (ORDER BY exec_date) AS next_exec_date
    FROM (SELECT lag(dt) OVER (ORDER BY dt) AS signal_date, dt AS exec_date FROM trade_calendar)
    WHERE date_trunc('week', signal_date) < date_trunc('week', exec_date)
)"""

MAIN_BOARD_UNIVERSE_SQL = f"""
WITH {MARKET_CTES}
SELECT dt, trade_code, close_price FROM bars WHERE eligible
"""

LIMIT_UP_FLAGS_SQL = f"""
WITH {MARKET_CTES}
SELECT dt, trade_code, close_price, prev_close, limit_price, limit_up FROM bars
"""

LIMIT_UP_STREAKS_SQL = f"""
WITH {MARKET_CTES},
runs AS (
    SELECT trade_code, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS bar_count,
           arg_min(prev_close, dt)::DOUBLE AS before_run, arg_max(c, dt) AS last_close,
           max(bar_no) AS last_no
    FROM (
        SELECT *, bar_no - row_number() OVER (PARTITION BY trade_code ORDER BY dt) AS run
        FROM bars WHERE main_board AND limit_up
    )
    GROUP BY trade_code, run
)
SELECT runs.trade_code, first_dt, last_dt, bar_count,
       last_close / before_run - 1 AS streak_return, bars.c / last_close - 1 AS next_return
FROM runs LEFT JOIN bars ON bars.trade_code = runs.trade_code AND bars.bar_no = last_no + 1
"""

CALENDAR_FILLED_PRICES_SQL = f"""
WITH {MARKET_CTES},
spans AS (SELECT trade_code, min(dt) AS first_dt, max(dt) AS last_dt FROM bars GROUP BY 1),
grid AS (SELECT trade_code, dt FROM spans JOIN days ON dt BETWEEN first_dt AND last_dt)
SELECT g.trade_code, g.dt, b.dt AS price_dt, close_price, b.dt <> g.dt AS is_filled,
       c / lag(c) OVER (PARTITION BY g.trade_code ORDER BY g.dt) - 1 AS daily_return
FROM grid g ASOF JOIN bars b ON g.trade_code = b.trade_code AND g.dt >= b.dt
"""

WEEKLY_BARS_SQL = f"""
WITH {MARKET_CTES},
weeks AS (
    SELECT trade_code, date_trunc('week', dt)::DATE AS week_start,
           first(open_price ORDER BY dt) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, last(close_price ORDER BY dt) AS close_price,
           sum(volume)::BIGINT AS volume, sum(amount)::DECIMAL(28, 2) AS amount,
           count(*) AS bar_count
    FROM bars GROUP BY 1, 2
)
SELECT *, close_price::DOUBLE
          / lag(close_price::DOUBLE) OVER (PARTITION BY trade_code ORDER BY week_start) - 1
          AS week_return
FROM weeks
"""

TRADING_GAPS_SQL = f"""
WITH {MARKET_CTES},
spans AS (
    SELECT trade_code, min(dt) AS first_dt, least(delist_date, (FROM today)) AS last_dt
    FROM bars JOIN securities USING (trade_code) GROUP BY trade_code, delist_date
),
due AS (
    SELECT trade_code, dt, day_no, max(dt) OVER (PARTITION BY trade_code) AS last_due
    FROM spans JOIN days ON dt BETWEEN first_dt AND last_dt
),
idle AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY trade_code ORDER BY dt) AS run
    FROM due ANTI JOIN (FROM bars WHERE volume > 0) USING (trade_code, dt)
)
SELECT trade_code, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS idle_days,
       max(dt) = max(last_due) AS is_open
FROM idle GROUP BY trade_code, run
"""

POOL_STYLE_RETURNS_SQL = f"""
WITH {MARKET_CTES},
daily AS (
    SELECT pool_style, dt, count(*) AS stock_count, avg(r) AS mean_return
    FROM bars JOIN (SELECT DISTINCT * FROM stock_pool) USING (trade_code)
    WHERE r IS NOT NULL AND pool_style IS NOT NULL GROUP BY 1, 2
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY pool_style ORDER BY dt) AS index_value
FROM daily
"""

MARKET_BETA_SQL = f"""
WITH {MARKET_CTES},
daily AS (
    SELECT dt, trade_code, r AS stock_return, avg(r) OVER (PARTITION BY dt) AS market_return
    FROM bars WHERE main_board AND r IS NOT NULL
),
fitted AS (
    SELECT *, CASE WHEN min(market_return) OVER earlier < max(market_return) OVER earlier
                   THEN regr_slope(stock_return, market_return) OVER earlier END AS beta
    FROM daily
    WINDOW earlier AS (
        PARTITION BY trade_code ORDER BY dt ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 60
)
SELECT *, stock_return - beta * market_return AS own_return FROM fitted
"""

# Exact result from a brute-force pairwise comparison; the job may miss a few of these pairs.
ALL_CORRELATED_PAIRS_SQL = f"""
WITH {MARKET_CTES},
year_days AS (SELECT dt FROM trade_calendar WHERE year(dt) = 2025),
stocks AS (
    SELECT trade_code FROM bars SEMI JOIN year_days USING (dt) GROUP BY 1 HAVING count(*) >= 120
),
series AS (
    SELECT trade_code, dt, coalesce(r, 0) AS r
    FROM (FROM stocks, year_days) LEFT JOIN bars USING (trade_code, dt)
)
SELECT a.trade_code AS code_a, b.trade_code AS code_b, corr(a.r, b.r) AS correlation
FROM series a JOIN series b ON a.dt = b.dt AND a.trade_code < b.trade_code
GROUP BY 1, 2 HAVING correlation >= 0.8 AND isfinite(correlation)
"""
