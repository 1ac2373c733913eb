"""DuckDB reference queries for the research jobs that can be expressed in SQL."""

from factorloom.plans.factors.sql import FACTOR_CTES
from factorloom.plans.market.sql import MARKET_CTES
from factorloom.plans.models.sql import LABEL_CTES

FACTOR_COVERAGE_SQL = f"""
WITH {FACTOR_CTES}
SELECT date_trunc('month', dt)::DATE AS month_start, factor, count(*) AS row_count,
       count(value) AS filled_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM factor_values GROUP BY 1, 2
"""

FACTOR_RANK_IC_SQL = f"""
WITH {LABEL_CTES},
pairs AS (
    SELECT dt, factor, round(value, 10) AS x, round(label, 10) AS y
    FROM factor_values JOIN labels USING (dt, trade_code)
    WHERE value IS NOT NULL AND label IS NOT NULL
),
ranks AS (
    SELECT dt, factor,
           rank() OVER by_x + count(*) OVER by_x AS x, rank() OVER by_y + count(*) OVER by_y AS y
    FROM pairs
    WINDOW by_x AS (PARTITION BY dt, factor ORDER BY pairs.x),
           by_y AS (PARTITION BY dt, factor ORDER BY pairs.y)
)
SELECT dt, factor, count(*) AS stock_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_ic
FROM ranks GROUP BY 1, 2 HAVING count(*) >= 3
"""

FACTOR_SCREENING_SQL = f"""
WITH {LABEL_CTES},
daily AS (
    SELECT factor, horizon, corr(value, later_return) AS ic
    FROM factor_values JOIN forward USING (dt, trade_code)
    WHERE value IS NOT NULL AND later_return IS NOT NULL
    GROUP BY dt, factor, horizon
    HAVING count(*) >= 3 AND least(stddev_samp(value), stddev_samp(later_return)) >= 1e-12
),
wanted AS (
    SELECT printf('alpha_%03d', number) AS factor, unnest([1, 5, 10, 20]) AS horizon
    FROM range(1, 121) numbers(number)
)
SELECT factor, horizon, count(ic) AS day_count, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic,
       mean_ic / nullif(std_ic, 0) AS ic_ratio
FROM wanted LEFT JOIN daily USING (factor, horizon) GROUP BY 1, 2
"""

FACTOR_QUANTILE_RETURNS_SQL = f"""
WITH {LABEL_CTES},
placed AS (
    SELECT dt, factor, label, count(*) OVER (PARTITION BY dt, factor) AS n,
           row_number() OVER (PARTITION BY dt, factor ORDER BY round(value, 10), trade_code) AS i
    FROM factor_values JOIN labels USING (dt, trade_code)
    WHERE value IS NOT NULL AND dt IN (SELECT signal_date FROM rebalances)
)
SELECT dt AS signal_date, factor, (5 * (i - 1) // n + 1)::INT AS quintile,
       count(*) AS stock_count, avg(label) AS mean_label
FROM placed WHERE n >= 5 GROUP BY 1, 2, 3
"""

FACTOR_DRIFT_SQL = f"""
WITH {FACTOR_CTES},
present AS (
    SELECT factor, round(value, 10) AS value,
           CASE WHEN year(dt) >= 2025 THEN date_trunc('month', dt)::DATE END AS month_start
    FROM factor_values WHERE value IS NOT NULL
),
deciles AS (
    SELECT factor, [base[(k * len(base) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT factor, list_sort(list(value)) AS base FROM present
        WHERE month_start IS NULL GROUP BY 1
    )
),
histograms AS (
    SELECT factor, month_start, count(*) AS value_count,
           histogram(len([edge FOR edge IN edges IF edge < value])) AS counts
    FROM present JOIN deciles USING (factor) GROUP BY 1, 2
),
shares AS (
    SELECT *, (coalesce(counts[bin], 0) + 0.5)::DOUBLE / (value_count + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM histograms)
)
SELECT factor, p.month_start, p.value_count, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q USING (factor, bin)
WHERE p.month_start IS NOT NULL AND q.month_start IS NULL GROUP BY 1, 2, 3
"""

FACTOR_NEUTRALIZE_SQL = f"""
WITH {MARKET_CTES},
momentum AS (
    SELECT *, c / lag(c, 20) OVER (PARTITION BY trade_code ORDER BY dt) - 1 AS raw_value FROM bars
),
centred AS (
    SELECT dt, trade_code, industry, raw_value, raw_value - avg(raw_value) OVER peers AS y,
           (min(amount) OVER peers < max(amount) OVER peers)::INT
           * (ln(amount) - avg(ln(amount)) OVER peers) AS x
    FROM momentum LEFT JOIN securities USING (trade_code)
    WHERE eligible AND raw_value IS NOT NULL AND amount > 0
    WINDOW peers AS (PARTITION BY dt, industry)
)
SELECT dt, trade_code, industry, raw_value,
       y - x * coalesce(sum(x * y) OVER that_day / nullif(sum(x * x) OVER that_day, 0), 0)
       AS residual
FROM centred WINDOW that_day AS (PARTITION BY dt)
"""
