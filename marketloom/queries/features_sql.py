"""DuckDB SQL equivalents of the queries in `queries.features`."""

from marketloom.queries.ingestion_sql import (
    CURRENT_BARS_SQL,
    LOAD_MARKET_BARS_SQL,
    LOAD_RISK_FREE_RATES_SQL,
    TRADES_SQL,
)


def log1p_sql(expr: str) -> str:
    """Return a SQL expression for ln(1 + expr) that is null where the logarithm is undefined."""
    return f"ln(CASE WHEN {expr} > -1 THEN 1 + {expr} END)"


def _rolling_features_sql(bars_sql: str, return_expr: str) -> str:
    return f"""
WITH growths AS (
    SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY asset_id ORDER BY bar_date) AS growth
    FROM ({bars_sql})
)
SELECT *,
       CASE WHEN count(ret) OVER six = 6 THEN sum(ret) OVER six END AS ret_6m,
       CASE WHEN count(ret) OVER six = 6 THEN stddev_samp(ret) OVER six END AS volatility,
       CASE WHEN count(ret) OVER six = 6 THEN avg(ret) OVER six END AS moving_avg,
       ret - moving_avg AS momentum
FROM (SELECT *, {return_expr} AS ret FROM growths)
WINDOW six AS (PARTITION BY asset_id ORDER BY bar_date ROWS 5 PRECEDING)
"""


def _bars_from_sql(start: str) -> str:
    return f"""
SELECT * FROM ({CURRENT_BARS_SQL}) WHERE bar_date BETWEEN DATE '{start}' AND DATE '2024-11-29'
"""


def _labelled_features_sql(joined_sql: str, extra: str = "") -> str:
    return f"""
SELECT asset_id, bar_date, ret, ret_6m, volatility, moving_avg, momentum, {extra} rf_6m,
       (ret_6m > rf_6m)::INTEGER AS label
FROM ({joined_sql})
WHERE open_px + high_px + low_px + close_px + adj_close + volume + ret_6m + rf_6m IS NOT NULL
"""


def _join_by_position_sql(rolling_sql: str, cash_returns_sql: str) -> str:
    return _labelled_features_sql(f"""
SELECT *
FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY bar_date) AS i FROM ({rolling_sql}))
JOIN (SELECT rf_6m, row_number() OVER (ORDER BY row_no) AS i FROM ({cash_returns_sql})) USING (i)
""")


def _cash_conventions_sql(rates_sql: str) -> str:
    return f"""
SELECT row_no, rate_date, r / 12 AS monthly, r / 2 AS half_year, {log1p_sql("6 * r")} AS log_six,
       CASE WHEN count(term) OVER six = 6 THEN sum(term) OVER six END AS rolling_log
FROM (SELECT *, rate_pct / 100 AS r, {log1p_sql("r")} AS term FROM ({rates_sql}))
WINDOW six AS (ORDER BY row_no ROWS 5 PRECEDING)
"""


_SIMPLE_ROLLING_SQL = _rolling_features_sql(_bars_from_sql("1995-12-31"), "growth - 1")
_LOG_ROLLING_SQL = _rolling_features_sql(_bars_from_sql("1995-12-31"), "ln(growth)")
_RECENT_ROLLING_SQL = _rolling_features_sql(_bars_from_sql("2014-04-30"), "ln(growth)")
_RECENT_RATES_SQL = (
    f"SELECT * FROM ({LOAD_RISK_FREE_RATES_SQL}) WHERE rate_date >= DATE '2014-06-30'"
)
_DEDUPLICATED_RATES_SQL = f"""
SELECT * FROM ({LOAD_RISK_FREE_RATES_SQL})
QUALIFY row_no = max(row_no) OVER (PARTITION BY rate_date)
"""
_WEEKLY_CLOSES_SQL = f"""
SELECT asset_id, date_trunc('week', tick_ts)::DATE AS bar_date,
       last(price ORDER BY tick_ts, tick_id) AS adj_close
FROM ({TRADES_SQL})
GROUP BY 1, 2
"""

PRICE_RETURNS_SQL = f"""
SELECT asset_id, bar_date, growth - 1 AS simple_ret, ln(growth) AS log_ret FROM ({_SIMPLE_ROLLING_SQL})
"""

ROLLING_FEATURES_SQL = f"""
SELECT asset_id, bar_date, ret, ret_6m, volatility, moving_avg, momentum FROM ({_SIMPLE_ROLLING_SQL})
"""

CASH_RATE_CONVENTIONS_SQL = _cash_conventions_sql(LOAD_RISK_FREE_RATES_SQL)

RATE_ALIGNMENT_DRIFT_SQL = f"""
SELECT asset_id, count(*) AS n_bars,
       count(*) FILTER (placed.row_no IS NULL OR dated.row_no IS NULL) AS n_unpaired,
       count(*) FILTER (placed.row_no <> dated.row_no) AS n_shifted,
       max(abs(placed.rate_date - dated.rate_date))::INTEGER AS max_gap_days,
       max(abs(placed.rate_pct - dated.rate_pct)) AS max_rate_gap
FROM ({LOAD_MARKET_BARS_SQL}) AS bars
LEFT JOIN ({LOAD_RISK_FREE_RATES_SQL}) AS placed ON bars.pos = placed.pos
ASOF LEFT JOIN ({_DEDUPLICATED_RATES_SQL}) AS dated ON bars.bar_date >= dated.rate_date
GROUP BY asset_id
"""

MARKET_FEATURES_SQL = _join_by_position_sql(
    _SIMPLE_ROLLING_SQL, LOAD_RISK_FREE_RATES_SQL
)

MARKET_FEATURES_LOG_FULL_SQL = _join_by_position_sql(
    _LOG_ROLLING_SQL,
    f"SELECT row_no, log_six AS rf_6m FROM ({CASH_RATE_CONVENTIONS_SQL})",
)

MARKET_FEATURES_LOG_RECENT_SQL = _join_by_position_sql(
    f"SELECT * FROM ({_RECENT_ROLLING_SQL}) WHERE bar_date >= DATE '2014-12-01'",
    f"SELECT row_no, rolling_log AS rf_6m FROM ({_cash_conventions_sql(_RECENT_RATES_SQL)})",
)

MARKET_FEATURES_ASOF_SQL = _labelled_features_sql(
    f"SELECT * FROM ({_SIMPLE_ROLLING_SQL}) ASOF JOIN ({_DEDUPLICATED_RATES_SQL}) ON bar_date >= rate_date",
    extra="rate_date,",
)

WEEKLY_FEATURES_FROM_TICKS_SQL = f"""
SELECT asset_id, bar_date AS week_start, adj_close AS close_px, ret, ret_6m AS ret_sum,
       volatility, moving_avg, momentum, rate_pct
FROM ({_rolling_features_sql(_WEEKLY_CLOSES_SQL, "growth - 1")})
ASOF LEFT JOIN ({_DEDUPLICATED_RATES_SQL}) ON bar_date >= rate_date
"""

FORWARD_LABELS_SQL = f"""
WITH ahead AS (
    SELECT asset_id, bar_date, lead(bar_date, 6) OVER history AS end_date,
           lead(ret_6m, 6) OVER history AS fwd_ret_6m
    FROM ({ROLLING_FEATURES_SQL})
    WINDOW history AS (PARTITION BY asset_id ORDER BY bar_date)
)
SELECT asset_id, bar_date, end_date,
       CASE WHEN bar_date >= DATE '2014-11-01' THEN 'test'
            WHEN end_date <= DATE '2014-10-31' THEN 'train' END AS split,
       volatility, momentum, moving_avg, rf_6m, fwd_ret_6m, (fwd_ret_6m > rf_6m)::INTEGER AS label
FROM ({MARKET_FEATURES_ASOF_SQL}) JOIN ahead USING (asset_id, bar_date)
WHERE fwd_ret_6m IS NOT NULL AND split IS NOT NULL
"""

SPLIT_BY_DATE_SQL = f"""
SELECT asset_id, bar_date,
       CASE WHEN bar_date <= DATE '2014-10-31' THEN 'train' ELSE 'test' END AS split,
       volatility, momentum, moving_avg, label
FROM ({MARKET_FEATURES_SQL})
"""

STRATIFIED_FOLDS_SQL = f"""
WITH train AS (
    SELECT asset_id, bar_date, label,
           row_number() OVER (PARTITION BY label ORDER BY bar_date, asset_id) AS i,
           label <> first_value(label) OVER (ORDER BY bar_date, asset_id) AS is_second
    FROM ({SPLIT_BY_DATE_SQL})
    WHERE split = 'train'
), dealt AS (
    SELECT label, (row_number() OVER (ORDER BY is_second, i) - 1) % 3 AS fold FROM train
), seats AS (
    SELECT label, fold, row_number() OVER (PARTITION BY label ORDER BY fold) AS i FROM dealt
)
SELECT asset_id, bar_date, label, fold::INTEGER AS fold FROM train JOIN seats USING (label, i)
"""

MONTH_END_FEATURES_SQL = f"""
SELECT asset_id, bar_date, row_no, rate_date, ret, ret_6m, volatility, moving_avg, momentum, rf_6m,
       (ret_6m > rf_6m)::INTEGER AS label
FROM ({_SIMPLE_ROLLING_SQL}) JOIN ({LOAD_RISK_FREE_RATES_SQL}) ON rate_date = last_day(bar_date)
WHERE open_px + high_px + low_px + close_px + adj_close + volume + ret_6m + rf_6m IS NOT NULL
"""
