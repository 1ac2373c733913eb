"""DuckDB reference queries for the portfolio jobs that can be expressed in SQL."""

from factorloom.plans.market.sql import MAIN_BOARD, MARKET_CTES

# Adds the ``positions`` CTE, and ``portfolios`` with the previous and next execution dates.
POSITION_CTES = f"""{MARKET_CTES},
positions AS (
    FROM (
        FROM signal_archive WHERE exec_date IS NOT NULL AND trade_code IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY strategy_id, exec_date, trade_code)
    )
    WHERE weight > 0 AND weight <= 1
),
portfolios AS (
    SELECT *, lag(exec_date) OVER sent AS previous_date, lead(exec_date) OVER sent AS next_date
    FROM (SELECT DISTINCT strategy_id, exec_date FROM positions)
    WINDOW sent AS (PARTITION BY strategy_id ORDER BY exec_date)
)"""

_HELD_CTES = f"""{POSITION_CTES},
periods AS (
    SELECT *, least(next_date, (FROM today)) AS end_date
    FROM positions JOIN portfolios USING (strategy_id, exec_date)
    WHERE exec_date <= (FROM today)
),
held AS (
    SELECT p.*, bought.close_price AS entry_price, sold.close_price AS exit_price,
           sold.dt AS exit_dt, coalesce(sold.c / bought.c - 1, 0) AS stock_return,
           weight * stock_return AS contribution
    FROM periods p
    ASOF LEFT JOIN bars bought ON p.trade_code = bought.trade_code AND exec_date >= bought.dt
    ASOF LEFT JOIN bars sold ON p.trade_code = sold.trade_code AND end_date >= sold.dt
),
gross AS (SELECT strategy_id, exec_date, sum(contribution) AS gross_return FROM held GROUP BY 1, 2),
drifted AS (
    SELECT *, weight * (1 + stock_return) / nullif(1 + gross_return, 0) AS drifted_weight
    FROM held JOIN gross USING (strategy_id, exec_date)
)"""

_NET_VALUE_CTES = f"""{_HELD_CTES},
opening AS (
    SELECT strategy_id, exec_date, coalesce(product(1 + gross_return) OVER (
        PARTITION BY strategy_id ORDER BY exec_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS opening_value
    FROM gross
),
held_days AS (
    FROM held JOIN trade_calendar ON dt BETWEEN exec_date AND end_date
    WHERE dt > exec_date OR previous_date IS NULL
),
valued AS (
    SELECT strategy_id, h.dt,
           opening_value * (1 + sum(weight * coalesce(c / entry_price::DOUBLE - 1, 0))) AS net_value
    FROM held_days h
    ASOF LEFT JOIN bars b ON h.trade_code = b.trade_code AND h.dt >= b.dt
    JOIN opening USING (strategy_id, exec_date)
    GROUP BY strategy_id, h.dt, opening_value
),
net_values AS (
    SELECT *, net_value / nullif(lag(net_value, 1, 1) OVER life, 0) - 1 AS daily_return,
           net_value / greatest(1, max(net_value) OVER life) - 1 AS drawdown,
           row_number() OVER life AS row_no, lead(dt) OVER life AS next_dt
    FROM valued WINDOW life AS (PARTITION BY strategy_id ORDER BY dt)
)"""

STRATEGY_SIGNAL_FILES_SQL = f"""
WITH {POSITION_CTES}
SELECT strategy_id, trade_code, weight, pred, signal_date, exec_date FROM positions
QUALIFY exec_date = max(exec_date) OVER (PARTITION BY strategy_id)
"""

SIGNAL_VALIDATION_SQL = f"""
WITH {POSITION_CTES},
checked AS (
    SELECT *,
           exec_date IS DISTINCT FROM (SELECT min(dt) FROM days WHERE dt > signal_date) AS bad_date,
           NOT {MAIN_BOARD} OR EXISTS (
               SELECT 1 FROM st_periods s
               WHERE s.trade_code = p.trade_code
                 AND exec_date BETWEEN start_dt AND coalesce(end_dt, DATE '9999-12-31')
           ) AS outside
    FROM positions p
)
SELECT strategy_id, exec_date, count(*) AS held_count, sum(weight) AS weight_sum,
       count(*) > top_n AS too_many, count(*) FILTER (bad_date) AS bad_dates,
       count(*) FILTER (outside) AS ineligible, count(*) FILTER (traded.dt IS NULL) AS no_bar,
       count(*) FILTER (picked.limit_up OR traded.limit_up) AS limit_up
FROM checked p
LEFT JOIN bars picked ON picked.trade_code = p.trade_code AND picked.dt = signal_date
LEFT JOIN bars traded ON traded.trade_code = p.trade_code AND traded.dt = exec_date
LEFT JOIN strategies USING (strategy_id)
GROUP BY strategy_id, exec_date, top_n
"""

PORTFOLIO_RETURNS_SQL = f"""
WITH {_NET_VALUE_CTES}
SELECT strategy_id, dt, net_value, daily_return FROM net_values
"""

PERFORMANCE_SUMMARY_SQL = f"""
WITH {_NET_VALUE_CTES}
SELECT strategy_id, risk_profile, count(*) AS day_count, arg_max(net_value, dt) - 1 AS total_return,
       CASE WHEN total_return > -1 THEN (1 + total_return) ** (252 / day_count) - 1 END
       AS annual_return,
       stddev_samp(daily_return) * sqrt(252) AS annual_volatility,
       CASE WHEN annual_volatility >= 1e-12 THEN 252 * avg(daily_return) / annual_volatility END
       AS sharpe,
       min(drawdown) AS max_drawdown
FROM net_values LEFT JOIN strategies USING (strategy_id) GROUP BY 1, 2
"""

DRAWDOWN_EPISODES_SQL = f"""
WITH {_NET_VALUE_CTES},
under_water AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY strategy_id ORDER BY dt) AS run
    FROM net_values WHERE drawdown < -1e-9
)
SELECT strategy_id, min(dt) AS start_dt, min(dt) FILTER (drawdown <= depth + 1e-9) AS trough_dt,
       arg_max_null(next_dt, dt) AS recovery_dt, count(*) AS day_count, depth
FROM (SELECT *, min(drawdown) OVER (PARTITION BY strategy_id, run) AS depth FROM under_water)
GROUP BY strategy_id, run, depth
"""

MONTHLY_EXCESS_RETURNS_SQL = f"""
WITH {_NET_VALUE_CTES},
market AS (SELECT dt, avg(r) AS mean_return FROM bars WHERE main_board GROUP BY 1)
SELECT strategy_id, date_trunc('month', dt)::DATE AS month_start, count(*) AS day_count,
       product(1 + daily_return) - 1 AS strategy_return,
       product(1 + coalesce(mean_return, 0)) - 1 AS market_return,
       strategy_return - market_return AS excess_return
FROM net_values LEFT JOIN market USING (dt) WHERE row_no > 1 GROUP BY 1, 2
"""

REBALANCE_TRADES_SQL = f"""
WITH {POSITION_CTES},
outgoing AS (
    SELECT strategy_id, next_date AS exec_date, trade_code, weight
    FROM positions JOIN portfolios USING (strategy_id, exec_date) WHERE next_date IS NOT NULL
)
SELECT strategy_id, exec_date, trade_code, coalesce(outgoing.weight, 0) AS old_weight,
       coalesce(positions.weight, 0) AS new_weight, new_weight - old_weight AS weight_change,
       CASE WHEN weight_change > 0 THEN 'buy' ELSE 'sell' END AS side
FROM positions FULL JOIN outgoing USING (strategy_id, exec_date, trade_code)
WHERE weight_change <> 0
"""

FINAL_HOLDINGS_SQL = f"""
WITH {_HELD_CTES}
SELECT strategy_id, trade_code, exec_date, weight, entry_price, exit_price AS last_price,
       exit_dt AS price_dt, stock_return, drifted_weight AS current_weight
FROM drifted QUALIFY exec_date = max(exec_date) OVER (PARTITION BY strategy_id)
"""

STOCK_ATTRIBUTION_SQL = f"""
WITH {_HELD_CTES}
SELECT strategy_id, exec_date, trade_code, end_date, weight, entry_price, exit_price,
       stock_return, contribution
FROM held
"""

INDUSTRY_ATTRIBUTION_SQL = f"""
WITH {_HELD_CTES},
exposed AS (
    SELECT strategy_id, exec_date, end_date, coalesce(industry, 'unknown') AS industry,
           sum(weight) AS weight, sum(contribution) AS contribution
    FROM held LEFT JOIN securities USING (trade_code) GROUP BY 1, 2, 3, 4
),
members AS (
    SELECT exec_date, end_date, coalesce(industry, 'unknown') AS industry, trade_code, c AS entry
    FROM (SELECT DISTINCT exec_date, end_date FROM held)
    JOIN bars ON dt = exec_date JOIN securities USING (trade_code)
),
benchmarks AS (
    SELECT exec_date, end_date, industry, avg(c / entry - 1) AS mean_return
    FROM members m ASOF JOIN bars b ON m.trade_code = b.trade_code AND end_date >= b.dt
    GROUP BY 1, 2, 3
)
SELECT strategy_id, exec_date, industry, weight, contribution,
       coalesce(mean_return, 0) AS industry_return, weight * industry_return AS industry_effect,
       contribution - industry_effect AS selection_effect
FROM exposed LEFT JOIN benchmarks USING (exec_date, end_date, industry)
"""

PORTFOLIO_TURNOVER_SQL = f"""
WITH {_HELD_CTES},
outgoing AS (SELECT strategy_id, next_date AS exec_date, trade_code, drifted_weight FROM drifted),
changes AS (
    SELECT strategy_id, exec_date, coalesce(weight, 0) - coalesce(drifted_weight, 0) AS change
    FROM held FULL JOIN outgoing USING (strategy_id, exec_date, trade_code)
)
SELECT strategy_id, exec_date, sum(greatest(change, 0)) AS bought,
       sum(greatest(-change, 0)) AS sold, gross_return,
       gross_return - 0.001 * (bought + sold) AS net_return
FROM changes JOIN gross USING (strategy_id, exec_date) GROUP BY 1, 2, gross_return
"""

BASKET_ORDERS_SQL = f"""
WITH {POSITION_CTES},
funded AS (
    SELECT *, capital::DECIMAL(30, 2) * weight::VARCHAR::DECIMAL(7, 6) AS budget
    FROM positions JOIN strategies USING (strategy_id) WHERE capital > 0
    QUALIFY exec_date = max(exec_date) OVER (PARTITION BY strategy_id)
)
SELECT strategy_id, f.trade_code, exec_date, close_price AS ref_price,
       coalesce(floor(budget)::BIGINT // (close_price * 100)::BIGINT, 0) * 100 AS shares,
       coalesce(shares * close_price, 0)::DECIMAL(18, 2) AS order_value
FROM funded f ASOF LEFT JOIN bars b ON f.trade_code = b.trade_code AND exec_date > b.dt
"""

POSITION_CROWDING_SQL = f"""
WITH {POSITION_CTES},
demand AS (
    SELECT exec_date, trade_code, count(*) AS strategy_count,
           sum(weight * coalesce(capital, 0)) AS target_value
    FROM positions LEFT JOIN strategies USING (strategy_id) GROUP BY 1, 2
),
usual AS (
    SELECT trade_code, dt,
           avg(amount) OVER (PARTITION BY trade_code ORDER BY dt ROWS 19 PRECEDING) AS usual_amount
    FROM bars
)
SELECT d.*, usual_amount,
       CASE WHEN usual_amount > 0 THEN target_value / usual_amount END AS days_of_trading
FROM demand d ASOF LEFT JOIN usual u ON d.trade_code = u.trade_code AND exec_date > u.dt
"""

TRADE_ROUND_TRIPS_SQL = f"""
WITH {_HELD_CTES},
marked AS (
    SELECT *, coalesce(lag(exec_date) OVER own <> previous_date, true) AS is_entry
    FROM periods WINDOW own AS (PARTITION BY strategy_id, trade_code ORDER BY exec_date)
),
numbered AS (
    SELECT *, sum(is_entry::INT) OVER (PARTITION BY strategy_id, trade_code ORDER BY exec_date) trip
    FROM marked
),
trips AS (
    SELECT strategy_id, trade_code, min(exec_date) AS entry_date, max(end_date) AS exit_date,
           bool_or(coalesce(next_date > end_date, true)) AS is_open, count(*) AS rebalance_count
    FROM numbered GROUP BY strategy_id, trade_code, trip
),
priced AS (
    SELECT t.*, bought.close_price AS entry_price, sold.close_price AS exit_price,
           sold.c / bought.c - 1 AS trip_return, bought.dt AS entry_bar
    FROM trips t
    ASOF LEFT JOIN bars bought ON t.trade_code = bought.trade_code AND entry_date >= bought.dt
    ASOF LEFT JOIN bars sold ON t.trade_code = sold.trade_code AND exit_date >= sold.dt
)
SELECT p.* EXCLUDE entry_bar, max(c / entry_price::DOUBLE - 1) AS best_return,
       min(c / entry_price::DOUBLE - 1) AS worst_return
FROM priced p LEFT JOIN bars b ON p.trade_code = b.trade_code AND dt BETWEEN entry_bar AND exit_date
GROUP BY ALL
"""

BLOCKED_SALES_SQL = f"""
WITH {MARKET_CTES},
sells AS (FROM ({REBALANCE_TRADES_SQL}) WHERE side = 'sell' AND exec_date <= (FROM today)),
judged AS (
    SELECT *, CASE WHEN coalesce(volume, 0) <= 0 THEN 'no_volume'
        WHEN close_price <= round(prev_close * CASE
            WHEN trade_code LIKE '30%.SZ' OR trade_code LIKE '68%.SH' THEN 0.8 ELSE 0.9 END, 2)
        THEN 'limit_down' END AS obstacle
    FROM bars
)
SELECT strategy_id, exec_date, s.trade_code, -weight_change AS sold_weight,
       CASE WHEN planned.dt = exec_date THEN planned.obstacle ELSE 'no_bar' END AS reason,
       planned.close_price AS planned_price, sale.dt AS sale_date, sale.close_price AS sale_price,
       sold_weight * (sale.c / planned.c - 1) AS delay_effect
FROM sells s
ASOF LEFT JOIN judged planned ON s.trade_code = planned.trade_code AND exec_date >= planned.dt
ASOF LEFT JOIN (FROM judged WHERE obstacle IS NULL) sale
    ON s.trade_code = sale.trade_code AND exec_date < sale.dt
WHERE reason IS NOT NULL
"""

PORTFOLIO_VALUE_AT_RISK_SQL = f"""
WITH {POSITION_CTES},
stock_days AS (FROM (SELECT DISTINCT trade_code FROM positions), trade_calendar),
day_returns AS (
    SELECT d.trade_code, d.dt,
           coalesce(c / lag(c) OVER (PARTITION BY d.trade_code ORDER BY d.dt) - 1, 0) AS gain
    FROM stock_days d ASOF LEFT JOIN bars b ON d.trade_code = b.trade_code AND d.dt >= b.dt
),
losses AS (
    SELECT strategy_id, exec_date, dt, -sum(weight * gain) AS loss
    FROM positions LEFT JOIN day_returns USING (trade_code) GROUP BY ALL
),
scenarios AS (
    SELECT strategy_id, exec_date,
           list_reverse_sort((list(loss ORDER BY dt DESC) FILTER (dt < exec_date))[:252]) AS worst,
           CASE WHEN min(dt) FILTER (dt > exec_date) <= (FROM today)
               THEN arg_min(loss, dt) FILTER (dt > exec_date) END AS next_loss
    FROM losses GROUP BY strategy_id, exec_date
)
SELECT strategy_id, exec_date, coalesce(len(worst), 0)::INT AS scenario_count,
       worst[(scenario_count + 19) // 20] AS value_at_risk,
       list_avg(worst[:(scenario_count + 19) // 20]) AS expected_shortfall,
       next_loss, next_loss > value_at_risk + 1e-9 AS breached
FROM scenarios
"""
