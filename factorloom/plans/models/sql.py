"""DuckDB reference queries for the training set. Model fits are tested against direct solutions."""

from factorloom.plans.factors.sql import FACTOR_CTES

# Adds ``forward`` returns per bar and horizon, and ``labels`` with each bar's split.
LABEL_CTES = f"""{FACTOR_CTES},
numbered AS (
    SELECT b.dt, trade_code, coalesce(day_no, 0) AS day_no, unnest([1, 5, 10, 20]) AS horizon
    FROM bars b ASOF LEFT JOIN days d ON b.dt >= d.dt
),
open_closes AS (SELECT trade_code, day_no, c FROM bars JOIN days USING (dt)),
forward AS (
    SELECT n.*, sold.c / bought.c - 1 AS later_return
    FROM numbered n
    LEFT JOIN open_closes bought
           ON bought.trade_code = n.trade_code AND bought.day_no = n.day_no + 1
    LEFT JOIN open_closes sold
           ON sold.trade_code = n.trade_code AND sold.day_no = n.day_no + horizon + 1
),
labels AS (
    SELECT f.dt, trade_code, later_return AS label, d.dt AS label_end,
           CASE WHEN f.dt >= DATE '2025-01-01' THEN 'test'
                WHEN later_return IS NULL THEN NULL
                WHEN d.dt <= DATE '2024-09-30' THEN 'train'
                WHEN f.dt > DATE '2024-09-30' AND d.dt < DATE '2025-01-01' THEN 'valid'
           END AS data_split
    FROM forward f LEFT JOIN days d ON d.day_no = f.day_no + 6 WHERE horizon = 5
)"""

_SCALED_COLUMNS = ", ".join(
    f"zs[{number}] AS alpha_{number:03d}" for number in range(1, 121)
)

# All eligible rows, including those not assigned to a split.
SCALED_EXAMPLES_SQL = f"""
WITH {LABEL_CTES},
vectors AS (SELECT dt, trade_code, list(z ORDER BY factor) AS zs FROM scaled GROUP BY 1, 2)
SELECT dt, trade_code, data_split, label, label_end, {_SCALED_COLUMNS}
FROM vectors JOIN labels USING (dt, trade_code)
"""

TRAINING_SET_SQL = f"{SCALED_EXAMPLES_SQL} WHERE data_split IS NOT NULL"
