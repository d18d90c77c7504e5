"""DuckDB SQL equivalents of the queries in `queries.backtests`."""

from marketloom.queries.features_sql import (
    FORWARD_LABELS_SQL,
    MARKET_FEATURES_LOG_FULL_SQL,
    MARKET_FEATURES_SQL,
    log1p_sql,
)

_VALID_PREDICTIONS_SQL = (
    "SELECT DISTINCT * FROM timing_calls WHERE prediction IN (0, 1)"
)
_TEST_FEATURES_SQL = (
    f"SELECT * FROM ({MARKET_FEATURES_SQL}) WHERE bar_date >= DATE '2014-11-01'"
)
_HALF_YEARLY_FEATURES_SQL = f"""
SELECT * FROM ({_TEST_FEATURES_SQL})
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY bar_date) % 6 = 1
"""
_SHARPE_EXPR = """
CASE WHEN count(*) = 1 THEN NULL
     WHEN min(excess_ret) = max(excess_ret) THEN 0
     ELSE avg(excess_ret) / stddev_samp(excess_ret) END AS sharpe
"""
_CLASSIFICATION_EXPRS = """
count(*) AS n_calls,
count(*) FILTER (prediction = 1 AND label = 1) AS tp,
count(*) FILTER (prediction = 1 AND label = 0) AS fp,
count(*) FILTER (prediction = 0 AND label = 1) AS fn,
count(*) FILTER (prediction = 0 AND label = 0) AS tn,
(tp + tn) / n_calls AS accuracy,
coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
"""


def _scored_predictions_sql(
    features_sql: str, start: str = "2014-11-01", market: str = "ret_6m"
) -> str:
    return f"""
SELECT *, CASE WHEN prediction = 1 THEN {market} ELSE rf_6m END AS strategy_ret,
       strategy_ret - rf_6m AS excess_ret
FROM ({_VALID_PREDICTIONS_SQL}) JOIN ({features_sql}) USING (asset_id, bar_date)
WHERE bar_date >= DATE '{start}'
"""


def _cumulative_log_returns_sql(returns_sql: str, series_col: str) -> str:
    return f"""
SELECT *, CASE WHEN log_ret IS NOT NULL
               THEN sum(log_ret) OVER (PARTITION BY {series_col}, asset_id ORDER BY bar_date)
          END AS cum_log_ret
FROM (SELECT {series_col}, asset_id, bar_date, {log1p_sql("strategy_ret")} AS log_ret FROM ({returns_sql}))
"""


_SCORED_PREDICTIONS_SQL = _scored_predictions_sql(MARKET_FEATURES_SQL)

STRATEGY_RETURNS_SQL = f"""
SELECT model_name, asset_id, bar_date, prediction, strategy_ret, excess_ret FROM ({_SCORED_PREDICTIONS_SQL})
"""

STRATEGY_SHARPE_SQL = f"""
SELECT model_name, asset_id, count(*) AS n_calls, avg(excess_ret) AS mean_excess,
       stddev_samp(excess_ret) AS sd_excess, {_SHARPE_EXPR}
FROM ({_SCORED_PREDICTIONS_SQL})
GROUP BY model_name, asset_id
"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT model_name, asset_id, {_CLASSIFICATION_EXPRS} FROM ({_SCORED_PREDICTIONS_SQL}) GROUP BY model_name, asset_id
"""

PERFORMANCE_SUMMARY_SQL = f"""
SELECT model_name, {_CLASSIFICATION_EXPRS}, {_SHARPE_EXPR} FROM ({_SCORED_PREDICTIONS_SQL}) GROUP BY model_name
"""

TOP_MODELS_SQL = f"""
SELECT asset_id,
       row_number() OVER (
           PARTITION BY asset_id
           ORDER BY round(sharpe, 9) DESC NULLS LAST,
                    list_position(['trend', 'reversal', 'calm', 'blend', 'bull', 'bear'],
                                  model_name) NULLS LAST,
                    model_name
       )::INTEGER AS model_rank,
       model_name, sharpe
FROM ({STRATEGY_SHARPE_SQL})
QUALIFY model_rank <= 3
"""

CUMULATIVE_LOG_RETURNS_SQL = _cumulative_log_returns_sql(
    _SCORED_PREDICTIONS_SQL, "model_name"
)

BENCHMARK_CURVES_SQL = _cumulative_log_returns_sql(
    f"""
SELECT asset_id, bar_date, unnest(['Market', 'Risk-Free']) AS series,
       unnest([ret_6m, rf_6m]) AS strategy_ret
FROM ({_TEST_FEATURES_SQL})
""",
    "series",
)

LOG_STRATEGY_CURVES_SQL = f"""
SELECT model_name, asset_id, bar_date, ret_6m AS market_ret, rf_6m AS cash_ret, strategy_ret,
       sum(strategy_ret) OVER (PARTITION BY model_name, asset_id ORDER BY bar_date) AS cum_ret
FROM ({_scored_predictions_sql(MARKET_FEATURES_LOG_FULL_SQL, start="2014-12-01")})
"""

MONTHLY_DECISIONS_SQL = f"""
SELECT model_name, asset_id, bar_date, strftime(bar_date, '%Y-%m') AS decision_month,
       CASE WHEN prediction = 1 THEN 'Invest' ELSE 'Don''t Invest' END AS decision
FROM ({_VALID_PREDICTIONS_SQL})
"""

NON_OVERLAPPING_BACKTEST_SQL = f"""
SELECT model_name, asset_id, count(*) AS n_periods, sum(prediction)::BIGINT AS n_invested,
       sum(ln(1 + strategy_ret)) AS strategy_total, sum(ln(1 + ret_6m)) AS market_total,
       sum(ln(1 + rf_6m)) AS cash_total
FROM ({_scored_predictions_sql(_HALF_YEARLY_FEATURES_SQL)})
WHERE ret_6m > -1 AND rf_6m > -1
GROUP BY model_name, asset_id
"""

FORWARD_BACKTEST_SQL = f"""
SELECT model_name, {_CLASSIFICATION_EXPRS}, {_SHARPE_EXPR}
FROM ({_scored_predictions_sql(FORWARD_LABELS_SQL, market="fwd_ret_6m")})
GROUP BY model_name
"""

PREDICTION_REPORT_SQL = f"""
SELECT asset_id, strftime(bar_date, '%Y-%m-%d') AS report_date,
       max(prediction) FILTER (model_name = 'trend') AS trend_predictions,
       max(prediction) FILTER (model_name = 'reversal') AS reversal_predictions,
       max(prediction) FILTER (model_name = 'calm') AS calm_predictions,
       max(prediction) FILTER (model_name = 'blend') AS blend_predictions,
       max(prediction) FILTER (model_name = 'bull') AS bull_predictions,
       max(prediction) FILTER (model_name = 'bear') AS bear_predictions
FROM ({_HALF_YEARLY_FEATURES_SQL}) LEFT JOIN ({_VALID_PREDICTIONS_SQL}) USING (asset_id, bar_date)
GROUP BY asset_id, bar_date
"""
