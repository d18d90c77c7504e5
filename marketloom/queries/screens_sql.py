"""DuckDB SQL reference queries for `queries.screens`."""

from marketloom.queries.ingestion_sql import finite_sql, valid_price_sql


def stock_returns_sql(start: str, universe: str = "0") -> str:
    """Return SQL for log returns from `start`, with the expression `universe` as ``market_id``."""
    return f"""
SELECT market_id, asset_id, price_date,
       ln(price / lag(price) OVER (PARTITION BY market_id, asset_id ORDER BY price_date)) AS ret
FROM (
    SELECT DISTINCT {universe} AS market_id, asset_id, price_date, {valid_price_sql("price")} AS price
    FROM stock_prices
    WHERE price_date BETWEEN DATE '{start}' AND DATE '2024-10-31'
)
"""


_CORRELATION_EXPR = """
CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END
"""


def _excess_returns_sql(universe: str) -> str:
    return f"""
SELECT market_id, asset_id, price_date, ret, {finite_sql("bond_yield")} / 12 AS rf_month,
       ret - rf_month AS excess_ret
FROM ({stock_returns_sql("2014-09-01", universe)})
LEFT JOIN bond_yields ON price_date = yield_date
"""


def _sharpe_sql(universe: str) -> str:
    return f"""
SELECT market_id, asset_id, count(excess_ret) AS n_returns, 12 * avg(excess_ret) AS annual_excess,
       sqrt(12) * stddev_samp(excess_ret) AS annual_risk,
       annual_excess / nullif(annual_risk, 0) AS sharpe
FROM ({_excess_returns_sql(universe)})
GROUP BY market_id, asset_id
"""


def _shortlist_sql(universe: str) -> str:
    return f"""
SELECT market_id, asset_id,
       row_number() OVER (
           PARTITION BY market_id ORDER BY round(sharpe, 11) DESC, asset_id
       )::INTEGER AS sharpe_rank,
       sharpe
FROM ({_sharpe_sql(universe)})
WHERE sharpe IS NOT NULL
QUALIFY sharpe_rank <= 10
"""


def _shortlist_correlations_sql(universe: str) -> str:
    return f"""
WITH listed AS ({_shortlist_sql(universe)}), rets AS (
    SELECT * FROM ({stock_returns_sql("2014-09-01", universe)})
    SEMI JOIN listed USING (market_id, asset_id)
    WHERE ret IS NOT NULL
), entries AS (
    SELECT market_id, a.asset_id AS asset_a, b.asset_id AS asset_b
    FROM listed AS a JOIN listed AS b USING (market_id)
), shared AS (
    SELECT market_id, a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS n,
           {_CORRELATION_EXPR} AS correlation
    FROM rets AS a JOIN rets AS b USING (market_id, price_date)
    GROUP BY 1, 2, 3
)
SELECT market_id, asset_a, asset_b, coalesce(n, 0) AS n_dates, correlation
FROM entries LEFT JOIN shared USING (market_id, asset_a, asset_b)
"""


def _diversification_scores_sql(universe: str) -> str:
    return f"""
WITH sums AS (
    SELECT market_id, asset_a, coalesce(sum(abs(correlation)), 0) - 1 AS corr_sum
    FROM ({_shortlist_correlations_sql(universe)})
    GROUP BY market_id, asset_a
)
SELECT sums.market_id, asset_id, sharpe, corr_sum, corr_sum / nullif(sharpe, 0) AS score
FROM ({_shortlist_sql(universe)}) AS stocks
JOIN sums ON stocks.market_id = sums.market_id AND asset_id = asset_a
"""


def _picks_sql(universe: str) -> str:
    return f"""
SELECT market_id, asset_id,
       row_number() OVER (
           PARTITION BY market_id ORDER BY round(score, 11) NULLS LAST, asset_id
       )::INTEGER AS pick_rank,
       sharpe, score
FROM ({_diversification_scores_sql(universe)})
QUALIFY pick_rank <= 5
"""


EXCESS_RETURNS_SQL = f"SELECT * EXCLUDE (market_id) FROM ({_excess_returns_sql('0')})"

ASSET_SHARPE_SQL = f"SELECT * EXCLUDE (market_id) FROM ({_sharpe_sql('0')})"

TOP_ASSETS_SQL = _shortlist_sql("market_id")

SHORTLIST_CORRELATIONS_SQL = _shortlist_correlations_sql("market_id")

MARKET_CORRELATION_MATRIX_SQL = f"""
WITH rets AS (SELECT * FROM ({stock_returns_sql("2014-09-01", "market_id")}) WHERE ret IS NOT NULL)
SELECT market_id, a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS n_dates,
       {_CORRELATION_EXPR} AS correlation
FROM rets AS a JOIN rets AS b USING (market_id, price_date)
WHERE a.asset_id < b.asset_id
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""

DIVERSIFICATION_SCORES_SQL = _diversification_scores_sql("market_id")

SCREEN_ASSETS_SQL = f"SELECT * EXCLUDE (market_id) FROM ({_picks_sql('0')})"

SCREEN_ASSETS_BY_MARKET_SQL = _picks_sql("market_id")

PICK_CORRELATIONS_SQL = f"""
WITH picks AS ({SCREEN_ASSETS_BY_MARKET_SQL}), matrix AS ({SHORTLIST_CORRELATIONS_SQL})
SELECT matrix.*
FROM matrix
JOIN picks AS one ON (one.market_id, one.asset_id) = (matrix.market_id, asset_a)
JOIN picks AS other ON (other.market_id, other.asset_id) = (matrix.market_id, asset_b)
"""
