"""DuckDB SQL reference queries for the `queries.portfolios` results that need no solver."""

from marketloom.queries.ingestion_sql import UPSERT_ALLOCATIONS_SQL, finite_sql
from marketloom.queries.screens_sql import stock_returns_sql

ALLOCATION_RETURNS_SQL = f"""
SELECT asset_id, price_date, ret FROM ({stock_returns_sql("2009-09-01")}) WHERE ret IS NOT NULL
"""

_SAMPLE_START_EXPR = "date_trunc('month', rebalance_date - INTERVAL 5 YEAR)::DATE"
_SCHEDULE_SQL = f"""
SELECT last_day(DATE '2014-10-01' + to_months(6 * step::INTEGER)) AS rebalance_date,
       {_SAMPLE_START_EXPR} AS sample_start
FROM range(21) AS steps (step)
"""

BASKET_RETURNS_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY basket_id) AS n_members
    FROM (SELECT DISTINCT basket_id, asset_id FROM basket_members)
), rets AS ({ALLOCATION_RETURNS_SQL})
SELECT basket_id, price_date, asset_id, ret
FROM members JOIN rets USING (asset_id)
QUALIFY count(*) OVER (PARTITION BY basket_id, price_date) = n_members
"""

_SAMPLES_SQL = f"""
WITH schedule AS ({_SCHEDULE_SQL})
SELECT * FROM ({BASKET_RETURNS_SQL})
JOIN schedule ON price_date BETWEEN sample_start AND rebalance_date
"""

REBALANCE_WINDOWS_SQL = f"""
WITH cash AS (
    SELECT rebalance_date, sample_start, yield_date, {finite_sql("bond_yield")} AS rf
    FROM ({_SCHEDULE_SQL})
    LEFT JOIN bond_yields ON yield_date BETWEEN sample_start AND rebalance_date
    QUALIFY row_number() OVER (PARTITION BY rebalance_date ORDER BY yield_date DESC) = 1
), extents AS (
    SELECT basket_id, rebalance_date, count(DISTINCT price_date) AS n,
           min(price_date) AS first_date, max(price_date) AS last_date
    FROM ({_SAMPLES_SQL})
    GROUP BY basket_id, rebalance_date
), windows AS (
    SELECT DISTINCT basket_id, unnest((SELECT list(rebalance_date) FROM cash)) AS rebalance_date
    FROM basket_members
)
SELECT basket_id, rebalance_date, sample_start, coalesce(n, 0) AS n_dates, first_date, last_date,
       yield_date, rf
FROM windows JOIN cash USING (rebalance_date) LEFT JOIN extents USING (basket_id, rebalance_date)
"""

BASKET_MEAN_RETURNS_SQL = f"""
SELECT basket_id, rebalance_date, asset_id, count(*) AS n_dates, avg(ret) AS mean_ret,
       12 * avg(ret) AS annual_ret
FROM ({_SAMPLES_SQL})
GROUP BY basket_id, rebalance_date, asset_id
"""

BASKET_COVARIANCES_SQL = f"""
WITH samples AS ({_SAMPLES_SQL})
SELECT basket_id, rebalance_date, a.asset_id AS asset_a, b.asset_id AS asset_b,
       count(*) AS n_dates, covar_samp(a.ret, b.ret) AS covariance
FROM samples AS a JOIN samples AS b USING (basket_id, rebalance_date, price_date)
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
"""

SCORE_PORTFOLIOS_SQL = f"""
WITH holdings AS (
    SELECT *, count(*) OVER portfolio AS n_members
    FROM weight_history
    WINDOW portfolio AS (PARTITION BY basket_id, rebalance_date, kind)
    QUALIFY count({finite_sql("weight")}) OVER portfolio = n_members
), rets AS ({ALLOCATION_RETURNS_SQL}), monthly AS (
    SELECT basket_id, rebalance_date, kind, sum(weight * ret) AS portfolio_ret
    FROM holdings JOIN rets USING (asset_id)
    WHERE price_date BETWEEN {_SAMPLE_START_EXPR} AND rebalance_date
    GROUP BY basket_id, rebalance_date, kind, price_date, n_members
    HAVING count(*) = n_members
)
SELECT basket_id, rebalance_date, kind, count(*) AS n_dates, 12 * avg(portfolio_ret) AS annual_ret,
       sqrt(12) * stddev_samp(portfolio_ret) AS risk,
       CASE WHEN risk >= 0.000001 THEN annual_ret / risk END AS ratio
FROM monthly
GROUP BY basket_id, rebalance_date, kind
HAVING count(*) >= 2
"""

REBALANCE_TRADES_SQL = f"""
WITH weights AS (
    SELECT * FROM ({UPSERT_ALLOCATIONS_SQL})
    QUALIFY bool_and(isfinite(weight) IS TRUE) OVER (PARTITION BY basket_id, rebalance_date, kind)
), sets AS (
    SELECT *, lag(rebalance_date) OVER (PARTITION BY basket_id, kind ORDER BY rebalance_date)
           AS previous_date
    FROM (SELECT DISTINCT basket_id, kind, rebalance_date FROM weights)
), quotes AS (
    SELECT DISTINCT asset_id, price_date, price
    FROM stock_prices WHERE isfinite(price) AND price > 0
), holdings AS (
    SELECT * FROM sets
    JOIN (SELECT basket_id, kind, rebalance_date AS previous_date, asset_id, weight FROM weights)
    USING (basket_id, kind, previous_date)
), grown AS (
    SELECT basket_id, kind, rebalance_date, h.asset_id,
           weight * coalesce(new.price / old.price, 1) AS worth,
           sum(worth) OVER (PARTITION BY basket_id, kind, rebalance_date) AS total
    FROM holdings h
    ASOF LEFT JOIN quotes old ON old.asset_id = h.asset_id AND old.price_date <= previous_date
    ASOF LEFT JOIN quotes new ON new.asset_id = h.asset_id AND new.price_date <= rebalance_date
)
SELECT basket_id, kind, rebalance_date, asset_id, previous_date,
       CASE WHEN worth IS NULL THEN 0 WHEN total > 0 THEN worth / total END AS held_weight,
       coalesce(weight, 0) AS target_weight,
       target_weight - held_weight AS trade
FROM (SELECT * FROM weights FULL JOIN grown USING (basket_id, kind, rebalance_date, asset_id))
JOIN sets USING (basket_id, kind, rebalance_date)
"""

REBALANCE_TURNOVER_SQL = f"""
SELECT basket_id, kind, rebalance_date, previous_date,
       count(*) FILTER (held_weight = 0 AND target_weight != 0) AS n_entering,
       count(*) FILTER (held_weight != 0 AND target_weight = 0) AS n_leaving,
       if(bool_or(trade IS NULL), NULL, (sum(abs(trade)) + sum(trade)) / 2) AS bought,
       if(bool_or(trade IS NULL), NULL, (sum(abs(trade)) - sum(trade)) / 2) AS sold,
       if(bool_or(trade IS NULL), NULL, sum(abs(trade)) / 2) AS turnover
FROM ({REBALANCE_TRADES_SQL})
GROUP BY ALL
"""
