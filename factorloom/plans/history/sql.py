"""DuckDB SQL equivalents of the history jobs whose results can be expressed in SQL."""

BAR_VALUE_COLUMNS = "open_price, high_price, low_price, close_price, volume, amount"

_KEY_NOT_NULL = "dt IS NOT NULL AND trade_code IS NOT NULL"
_IN_POOL = "trade_code IN (SELECT trade_code FROM stock_pool)"
_BAR_STRUCT = f"struct_pack({BAR_VALUE_COLUMNS})"
_INCREMENTAL_BATCH = (
    f"FROM marketinfo WHERE {_IN_POOL} AND dt > (SELECT max(dt) FROM price_history)"
)


def _qualify_latest_by(order_column: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY dt, trade_code ORDER BY {order_column} DESC) = 1"


INCREMENTAL_REFRESH_SQL = f"""
WITH batch AS ({_INCREMENTAL_BATCH})
SELECT dt, trade_code, {BAR_VALUE_COLUMNS}, NULL::VARCHAR AS remark FROM price_history
{_qualify_latest_by("line_no")} OR NOT EXISTS (FROM batch)
UNION ALL
SELECT dt, trade_code, {BAR_VALUE_COLUMNS}, remark FROM batch {_qualify_latest_by("row_id")}
"""

HISTORY_FIRST_LOAD_SQL = f"""
SELECT dt, trade_code, {BAR_VALUE_COLUMNS} FROM marketinfo
WHERE dt IS NOT NULL AND {_IN_POOL} {_qualify_latest_by("row_id")}
"""

REFRESH_LOAD_SUMMARY_SQL = f"""
WITH batch AS ({_INCREMENTAL_BATCH}),
merged AS (
    FROM (SELECT dt, trade_code FROM price_history UNION SELECT dt, trade_code FROM batch)
    WHERE EXISTS (FROM batch)
    UNION ALL SELECT dt, trade_code FROM price_history WHERE NOT EXISTS (FROM batch)
),
stages(stage, row_count, first_dt, last_dt) AS (
    SELECT 'stored', count(*), min(dt), max(dt) FROM price_history
    UNION ALL SELECT 'batch', count(*), min(dt), max(dt) FROM batch
    UNION ALL SELECT 'merged', count(*), min(dt), max(dt) FROM merged
)
SELECT stage, row_count, first_dt::VARCHAR AS first_day, last_dt::VARCHAR AS last_day,
       (last_dt + 1)::VARCHAR AS next_start, row_count = 0 AS is_empty
FROM stages
"""

MARKET_HISTORY_CATCH_UP_SQL = f"""
WITH runs(run_no, run_time) AS (
    VALUES (1, TIMESTAMP '2025-11-29'), (2, TIMESTAMP '2025-12-13'), (3, TIMESTAMP '2025-12-14'),
           (4, TIMESTAMP '2025-12-24'), (5, TIMESTAMP '2026-01-01')
),
seen AS (FROM marketinfo JOIN runs ON loaded_at < run_time WHERE {_KEY_NOT_NULL}),
marks AS (SELECT run_no + 1 AS run_no, max(dt) AS mark FROM seen GROUP BY 1)
SELECT dt, trade_code, row_id, {BAR_VALUE_COLUMNS}, run_no FROM seen LEFT JOIN marks USING (run_no)
WHERE mark IS NULL OR dt > mark {_qualify_latest_by("row_id")}
"""

MARKET_DATABASE_EXTRACT_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY dt, trade_code, row_id) AS row_pos,
       dt, trade_code, {BAR_VALUE_COLUMNS}, remark, loaded_at
{_INCREMENTAL_BATCH}
"""

HISTORY_CSV_EXPORT_SQL = rf"""
WITH fields AS (
    SELECT dt, trade_code, [
        dt::VARCHAR,
        CASE WHEN regexp_matches(trade_code, '[,"\r\n]')
             THEN '"' || replace(trade_code, '"', '""') || '"' ELSE trade_code END,
        open_price::VARCHAR, high_price::VARCHAR, low_price::VARCHAR, close_price::VARCHAR,
        volume::VARCHAR, amount::VARCHAR
    ] AS texts
    FROM price_history {_qualify_latest_by("line_no")}
)
SELECT row_number() OVER (ORDER BY trade_code NULLS LAST, dt NULLS LAST) AS row_pos,
       array_to_string([coalesce(field, '') FOR field IN texts], ',') AS csv_line
FROM fields
"""

BARS_KEEP_LAST_SQL = f"""
SELECT dt, trade_code, row_id, {BAR_VALUE_COLUMNS}, remark,
       count(*) OVER (PARTITION BY dt, trade_code) AS version_count
FROM marketinfo {_qualify_latest_by("row_id")}
"""

BAR_VERSION_HISTORY_SQL = f"""
WITH changes AS (
    FROM marketinfo WHERE {_KEY_NOT_NULL}
    QUALIFY {_BAR_STRUCT} IS DISTINCT FROM lag({_BAR_STRUCT}) OVER (PARTITION BY dt, trade_code ORDER BY row_id)
)
SELECT dt, trade_code, row_number() OVER versions AS version_no, row_id, {BAR_VALUE_COLUMNS},
       loaded_at AS known_from, lead(loaded_at) OVER versions AS known_until
FROM changes WINDOW versions AS (PARTITION BY dt, trade_code ORDER BY row_id)
"""

_SOURCE_TARGET_CTES = f"""
kept AS (
    SELECT dt, trade_code, {_BAR_STRUCT} AS old_bar FROM price_history WHERE {_KEY_NOT_NULL} {_qualify_latest_by("line_no")}
),
delivered AS (
    SELECT dt, trade_code, {_BAR_STRUCT} AS new_bar FROM marketinfo WHERE {_KEY_NOT_NULL} {_qualify_latest_by("row_id")}
)"""

HISTORY_UPSERT_SQL = f"""
WITH {_SOURCE_TARGET_CTES}
SELECT dt, trade_code, unnest(coalesce(new_bar, old_bar)),
       CASE WHEN old_bar IS NULL THEN 'inserted' WHEN new_bar IS NULL THEN 'kept'
            WHEN old_bar IS DISTINCT FROM new_bar THEN 'updated' ELSE 'unchanged'
       END AS merge_action
FROM kept FULL JOIN (FROM delivered WHERE {_IN_POOL}) USING (dt, trade_code)
"""

HISTORY_RECONCILE_SQL = f"""
WITH {_SOURCE_TARGET_CTES},
compared AS (
    SELECT *, old_bar IS DISTINCT FROM new_bar AS differs
    FROM kept
    FULL JOIN (FROM delivered WHERE dt <= (SELECT max(dt) FROM kept)) USING (dt, trade_code)
)
SELECT trade_code, {_IN_POOL} AS in_pool, count(*) FILTER (NOT differs) AS equal_days,
       count(*) FILTER (differs AND old_bar IS NOT NULL AND new_bar IS NOT NULL) AS changed_days,
       count(*) FILTER (differs AND old_bar IS NULL) AS missing_days,
       count(*) FILTER (differs AND new_bar IS NULL) AS surplus_days,
       min(dt) FILTER (differs) AS first_mismatch
FROM (SELECT trade_code FROM kept UNION SELECT trade_code FROM stock_pool)
LEFT JOIN compared USING (trade_code) GROUP BY trade_code
"""

BAR_VALIDATION_SQL = """
SELECT row_id, rule_name, dt, trade_code FROM (
    SELECT *, unnest([
        CASE WHEN dt IS NULL OR trade_code IS NULL THEN 'no_key' END,
        CASE WHEN trade_code IS NOT NULL AND trade_code NOT IN (SELECT trade_code FROM securities)
             THEN 'unknown_code' END,
        CASE WHEN dt IS NOT NULL AND dt NOT IN (FROM trade_calendar) THEN 'closed_day' END,
        CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL
               OR close_price IS NULL OR volume IS NULL OR amount IS NULL THEN 'missing_value' END,
        CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
             THEN 'bad_price' END,
        CASE WHEN high_price < open_price OR high_price < low_price OR high_price < close_price
               OR low_price > open_price OR low_price > close_price THEN 'bad_range' END,
        CASE WHEN volume < 0 OR amount < 0 THEN 'negative_size' END
    ]) AS rule_name
    FROM marketinfo
)
WHERE rule_name IS NOT NULL
"""

# The exact counts that the feed profile approximates.
EXACT_FEED_PROFILE_SQL = f"""
WITH feed AS (
    SELECT date_trunc('month', loaded_at)::DATE AS month_start, dt, trade_code
    FROM marketinfo WHERE {_KEY_NOT_NULL}
)
SELECT m.month_start, count(*) FILTER (f.month_start = m.month_start) AS row_count,
       count(DISTINCT trade_code) FILTER (f.month_start = m.month_start) AS stocks,
       count(DISTINCT (dt, trade_code)) FILTER (f.month_start = m.month_start) AS bars,
       count(DISTINCT trade_code) AS stocks_so_far, count(DISTINCT (dt, trade_code)) AS bars_so_far
FROM (SELECT DISTINCT month_start FROM feed) m JOIN feed f ON f.month_start <= m.month_start
GROUP BY 1
"""
