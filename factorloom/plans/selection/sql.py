"""DuckDB reference queries for the selection jobs that can be expressed in SQL."""

from factorloom.plans.factors.sql import z_score
from factorloom.plans.market.sql import MAIN_BOARD, MARKET_CTES

_RANKED_CTES = f"""{MARKET_CTES},
momentum AS (
    SELECT *, round(c / lag(c, 20) OVER (PARTITION BY trade_code ORDER BY dt) - 1, 10) AS pred
    FROM bars
),
ranked AS (
    SELECT signal_date, m.trade_code, exec_date, next_exec_date, pred, traded.c AS entry,
           coalesce(NOT traded.limit_up, false) AS buyable,
           row_number() OVER (PARTITION BY signal_date ORDER BY pred DESC, m.trade_code)::INT
           AS pick_rank
    FROM momentum m
    JOIN rebalances ON m.dt = signal_date
    LEFT JOIN bars traded ON traded.trade_code = m.trade_code AND traded.dt = exec_date
    WHERE m.eligible AND NOT m.limit_up AND pred IS NOT NULL
)"""


def _select_holdings(sizes: list[int], condition: str = "buyable") -> str:
    return f"""
    SELECT *, 1 / count(*) OVER (PARTITION BY top_n, exec_date) AS weight
    FROM (
        FROM (SELECT *, unnest({sizes}) AS top_n FROM ranked)
        WHERE pick_rank <= 2 * top_n AND ({condition})
        QUALIFY row_number() OVER (PARTITION BY top_n, exec_date ORDER BY pick_rank) <= top_n
    )"""


SIGNAL_CANDIDATES_SQL = f"""
WITH {_RANKED_CTES}
SELECT signal_date, trade_code, exec_date, pred, pick_rank, pick_rank > 20 AS is_reserve
FROM ranked WHERE pick_rank <= 40
"""

WEEKLY_HOLDINGS_SQL = f"""
WITH {_RANKED_CTES}
SELECT top_n, exec_date, trade_code, signal_date, pred, pick_rank, weight
FROM ({_select_holdings([10, 100])})
"""

LATEST_SIGNAL_EXPORT_SQL = f"""
WITH {_RANKED_CTES}
SELECT trade_code, weight, pred, signal_date, exec_date
FROM ({_select_holdings([10], "buyable OR exec_date > (FROM today)")})
WHERE signal_date = (SELECT max(signal_date) FROM rebalances WHERE signal_date <= (FROM today))
"""

_SWEEP_SIZES = [10, 15, 20, 100, 150, 200]

TOP_N_SWEEP_SQL = f"""
WITH {_RANKED_CTES},
held AS (
    SELECT *, coalesce(next_exec_date, DATE '9999-12-31') AS sold_on
    FROM ({_select_holdings(_SWEEP_SIZES)})
),
earned AS (
    SELECT top_n, exec_date, weight * (c / entry - 1) AS gain
    FROM held ASOF JOIN bars ON held.trade_code = bars.trade_code AND sold_on >= bars.dt
),
periods AS (
    SELECT top_n, exec_date, count(gain) AS held_count, coalesce(sum(gain), 0) AS period_return
    FROM (SELECT exec_date, unnest({_SWEEP_SIZES}) AS top_n FROM rebalances)
    LEFT JOIN earned USING (top_n, exec_date)
    WHERE year(exec_date) = 2025 GROUP BY 1, 2
)
SELECT *, product(1 + period_return) OVER (PARTITION BY top_n ORDER BY exec_date) AS net_value
FROM periods
"""

SELECTION_FUNNEL_SQL = f"""
WITH {MARKET_CTES},
staged AS (
    SELECT exec_date, signal_date,
           CASE WHEN b.dt IS NULL THEN 0 WHEN NOT b.main_board THEN 1 WHEN NOT b.eligible THEN 2
                WHEN b.bar_no <= 20 THEN 3 WHEN b.limit_up THEN 4 WHEN traded.dt IS NULL THEN 5
                WHEN traded.limit_up THEN 6 ELSE 7 END AS stage
    FROM rebalances
    LEFT JOIN bars b ON b.dt = signal_date
    LEFT JOIN bars traded ON traded.trade_code = b.trade_code AND traded.dt = exec_date
    WHERE exec_date <= (FROM today)
)
SELECT exec_date, signal_date,
       count(*) FILTER (stage = 1) AS off_board, count(*) FILTER (stage = 2) AS under_st,
       count(*) FILTER (stage = 3) AS too_new, count(*) FILTER (stage = 4) AS signal_limit_up,
       count(*) FILTER (stage = 5) AS no_exec_bar, count(*) FILTER (stage = 6) AS exec_limit_up,
       count(*) FILTER (stage = 7) AS buyable
FROM staged GROUP BY 1, 2
"""

LOOK_AHEAD_AUDIT_SQL = f"""
WITH {_RANKED_CTES},
known_closes AS (
    SELECT signal_date, trade_code, dt, arg_max_null(close_price, row_id) AS known_close
    FROM marketinfo JOIN rebalances ON greatest(dt, loaded_at::DATE) <= signal_date
    WHERE dt IS NOT NULL AND {MAIN_BOARD} GROUP BY 1, 2, 3 HAVING known_close > 0
),
known_scores AS (
    SELECT signal_date, trade_code,
           round(known_close::DOUBLE / lag(known_close::DOUBLE, 20) OVER known - 1, 10) AS pred
    FROM known_closes WINDOW known AS (PARTITION BY signal_date, trade_code ORDER BY dt)
    QUALIFY dt = signal_date AND known_close < round(1.1 * lag(known_close) OVER known, 2)
),
known_picks AS (
    SELECT signal_date, trade_code,
           row_number() OVER (PARTITION BY signal_date ORDER BY pred DESC, trade_code)::INT
           AS known_rank,
           pred AS known_pred
    FROM known_scores k
    WHERE pred IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM st_periods s
        WHERE s.trade_code = k.trade_code
          AND signal_date BETWEEN start_dt AND coalesce(end_dt, DATE '9999-12-31')
    )
    QUALIFY known_rank <= 20
),
final_picks AS (
    SELECT signal_date, trade_code, pick_rank AS final_rank, pred AS final_pred
    FROM ranked WHERE pick_rank <= 20
)
SELECT * FROM known_picks FULL JOIN final_picks USING (signal_date, trade_code)
"""

DAILY_TOP_N_SQL = f"""
WITH {MARKET_CTES},
measured AS (
    SELECT dt, trade_code, eligible,
           c / lag(c, 60) OVER stock - 1 AS m, c / lag(c, 5) OVER stock - 1 AS s,
           CASE WHEN count(volume) OVER recent = 20
                THEN volume / nullif(avg(volume) OVER recent, 0) END AS v
    FROM bars
    WINDOW stock AS (PARTITION BY trade_code ORDER BY dt),
           recent AS (PARTITION BY trade_code ORDER BY dt ROWS 19 PRECEDING)
),
scored AS (
    SELECT dt, trade_code,
           {z_score("m", "that_day")} - {z_score("s", "that_day")} - {z_score("v", "that_day")}
           AS score
    FROM measured WHERE eligible AND m + s + v IS NOT NULL WINDOW that_day AS (PARTITION BY dt)
)
SELECT *, row_number() OVER (PARTITION BY dt ORDER BY score DESC, trade_code)::INT AS pick_rank
FROM scored QUALIFY pick_rank <= 200
"""
