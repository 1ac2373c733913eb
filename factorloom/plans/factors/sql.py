"""DuckDB SQL equivalents of the factors, using standard sliding window frames."""

from itertools import product

from factorloom.plans.market.sql import MARKET_CTES

_WINDOW_LENGTHS = (5, 10, 20, 60)


def _rolling_agg(function: str, *inputs: str) -> str:
    """Build an aggregate over the last ``{w}`` bars that is null if any input value is missing."""
    is_full = " AND ".join(f"count({x}) OVER w{{w}} = {{w}}" for x in inputs)
    return f"(CASE WHEN {is_full} THEN {function}({', '.join(inputs)}) OVER w{{w}} END)"


def _varies(x: str) -> str:
    return f"({_rolling_agg('min', x)} < {_rolling_agg('max', x)})"


def _stddev(x: str) -> str:
    return f"({_varies(x)}::INT * {_rolling_agg('stddev_samp', x)})"


def _corr(x: str, y: str) -> str:
    return (
        f"CASE WHEN {_varies(x)} AND {_varies(y)} THEN {_rolling_agg('corr', x, y)} END"
    )


_FORMULAS = (
    "c / lag(c, {w}) OVER stock - 1",
    f"c / {_rolling_agg('avg', 'c')} - 1",
    f"{_rolling_agg('avg', 'r')} / nullif({_stddev('r')}, 0)",
    f"({_rolling_agg('sum', 'cents')} - {{w}} * cents) / {{w}} / nullif({_stddev('cents')}, 0)",
    f"{_rolling_agg('sum', '(abs(r) - r) / 2')} / nullif({_rolling_agg('sum', 'abs(r)')}, 0)",
    _stddev("r"),
    f"sqrt({_rolling_agg('avg', 'log_range ** 2')} / (4 * ln(2)))",
    f"v / nullif({_rolling_agg('avg', 'v')}, 0)",
    f"{_stddev('v')} / nullif({_rolling_agg('avg', 'v')}, 0)",
    f"ln(nullif(greatest({_rolling_agg('sum', 'amount')}::DOUBLE / {{w}}, 0), 0))",
    _corr("c", "v"),
    _corr("r", "volume_change"),
    f"1000000 * {_rolling_agg('avg', 'abs(r) / nullif(a, 0)')}",
    f"{_rolling_agg('sum', 'sign(r) * v')} / nullif({_rolling_agg('sum', 'v')}, 0)",
    f"c / nullif({_rolling_agg('sum', 'amount')}::DOUBLE / nullif({_rolling_agg('sum', 'v')}, 0), 0) - 1",
    _rolling_agg("avg", "o / previous_c - 1"),
    _rolling_agg("avg", "c / nullif(o, 0) - 1"),
    _rolling_agg("avg", "(h - greatest(o, c) + 0 * o) / c"),
    _rolling_agg("avg", "(least(o, c) - l + 0 * o) / c"),
    f"(c - {_rolling_agg('min', 'l')}) / nullif({_rolling_agg('max', 'h')} - {_rolling_agg('min', 'l')}, 0)",
    f"CASE WHEN {_varies('r')} THEN list_avg([(x - list_avg(rs{{w}})) ** 3 FOR x IN rs{{w}}]) "
    "/ list_stddev_pop(rs{w}) ** 3 END",
    _rolling_agg("max", "r"),
    _corr("r", "previous_r"),
    _rolling_agg("regr_slope", "ln(c)", "bar_no"),
    f"abs(c - lag(c, {{w}}) OVER stock) / nullif({_rolling_agg('sum', 'abs(c - previous_c)')}, 0)",
    "dd{w}",
    _rolling_agg("min", "dd{w}"),
    f"sqrt({_rolling_agg('avg', 'dd{w} ** 2')})",
    f"sqrt({_rolling_agg('avg', '((abs(r) - r) / 2) ** 2')})",
    _rolling_agg("min", "r"),
)


def _render_per_window(template: str) -> str:
    return ",\n".join(template.format(w=w) for w in _WINDOW_LENGTHS)


_WINDOWS = "stock AS (PARTITION BY trade_code ORDER BY dt),\n" + _render_per_window(
    "w{w} AS (PARTITION BY trade_code ORDER BY dt ROWS {w} - 1 PRECEDING)"
)
_BASE_WINDOW_COLUMNS = _render_per_window(
    f"c / {_rolling_agg('max', 'c')} - 1 AS dd{{w}}, list(r) OVER w{{w}} AS rs{{w}}"
)
_FACTOR_COLUMNS = [
    f"{formula.format(w=w)} AS alpha_{number:03d}"
    for number, (formula, w) in enumerate(product(_FORMULAS, _WINDOW_LENGTHS), start=1)
]

_TERMS_CTES = f"""{MARKET_CTES},
inputs AS (
    SELECT dt, trade_code, eligible, bar_no, c, r, prev_close::DOUBLE AS previous_c,
           open_price::DOUBLE AS o, high_price::DOUBLE AS h, low_price::DOUBLE AS l,
           volume::DOUBLE AS v, amount, amount::DOUBLE AS a, (close_price * 100)::BIGINT AS cents
    FROM bars
),
terms AS (
    SELECT *, lag(r) OVER stock AS previous_r,
           ln(nullif(greatest(h / nullif(l, 0), 0), 0)) AS log_range,
           ln(nullif(greatest(v / nullif(lag(v) OVER stock, 0), 0), 0)) AS volume_change,
           {_BASE_WINDOW_COLUMNS}
    FROM inputs WINDOW {_WINDOWS}
)"""


def _select_factors(first: int, last: int, keys: str = "dt, trade_code") -> str:
    columns = ",\n".join(_FACTOR_COLUMNS[first - 1 : last])
    return f"SELECT {keys},\n{columns}\nFROM terms WINDOW {_WINDOWS}"


FACTOR_PANEL_SQL = f"WITH {_TERMS_CTES} {_select_factors(1, 120)}"
MOMENTUM_FACTORS_SQL = f"WITH {_TERMS_CTES} {_select_factors(1, 12)}"
REVERSAL_FACTORS_SQL = f"WITH {_TERMS_CTES} {_select_factors(13, 20)}"
VOLATILITY_FACTORS_SQL = f"WITH {_TERMS_CTES} {_select_factors(21, 28)}"
VOLUME_FACTORS_SQL = f"WITH {_TERMS_CTES} {_select_factors(29, 40)}"
PRICE_VOLUME_FACTORS_SQL = f"WITH {_TERMS_CTES} {_select_factors(41, 60)}"
CANDLE_FACTORS_SQL = f"WITH {_TERMS_CTES} {_select_factors(61, 80)}"
RETURN_SHAPE_FACTORS_SQL = f"WITH {_TERMS_CTES} {_select_factors(81, 100)}"
DRAWDOWN_FACTORS_SQL = f"WITH {_TERMS_CTES} {_select_factors(101, 120)}"


def z_score(value: str, window: str) -> str:
    stddev = f"stddev_samp({value}) OVER {window}"
    scaled = f"({value} - avg({value}) OVER {window}) / {stddev}"
    return f"coalesce(CASE WHEN {stddev} >= 1e-12 THEN {scaled} END, 0)"


# Defines ``factor_values`` (one row per eligible bar and factor) and ``scaled``, which adds ``z``.
FACTOR_CTES = f"""{_TERMS_CTES},
panel AS ({_select_factors(1, 120, "dt, trade_code, eligible")}),
factor_values AS (
    SELECT dt, trade_code, factor, value
    FROM (FROM panel WHERE eligible)
    UNPIVOT INCLUDE NULLS (value FOR factor IN (COLUMNS('^alpha_')))
),
scaled AS (SELECT *, {z_score("value", "(PARTITION BY dt, factor)")} AS z FROM factor_values)"""

FACTOR_SELECT_STANDARDIZE_SQL = f"""
WITH {FACTOR_CTES},
centred AS (
    SELECT *, median(value) OVER (PARTITION BY dt, factor) AS middle FROM factor_values
    WHERE factor IN ('alpha_003', 'alpha_023', 'alpha_103') AND value IS NOT NULL
),
spread AS (
    SELECT *, 5 * median(abs(value - middle)) OVER (PARTITION BY dt, factor) AS reach FROM centred
),
limited AS (
    SELECT dt, trade_code, factor, value AS raw_value,
           least(greatest(value, middle - reach), middle + reach) AS clipped
    FROM spread
)
SELECT *, {z_score("clipped", "(PARTITION BY dt, factor)")} AS z_score FROM limited
"""

SMOOTHED_TREND_FACTORS_SQL = f"""
WITH RECURSIVE {MARKET_CTES},
closes AS MATERIALIZED (SELECT dt, trade_code, bar_no, c, r FROM bars),
smoothed AS (
    SELECT dt, trade_code, bar_no, c AS fast, c AS slow, 0::DOUBLE AS signal,
           NULL::DOUBLE AS variance
    FROM closes WHERE bar_no = 1
    UNION ALL
    SELECT b.dt, b.trade_code, b.bar_no,
           (2 * c + 11 * fast) / 13 AS new_fast, (2 * c + 25 * slow) / 27 AS new_slow,
           0.2 * (new_fast - new_slow) + 0.8 * signal,
           coalesce(0.06 * r * r + 0.94 * variance, r * r)
    FROM smoothed s JOIN closes b ON b.trade_code = s.trade_code AND b.bar_no = s.bar_no + 1
)
SELECT dt, trade_code, fast AS ema_fast, slow AS ema_slow, fast - slow AS trend,
       signal AS trend_signal, sqrt(variance) AS smooth_volatility
FROM smoothed
"""
