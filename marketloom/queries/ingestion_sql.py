"""DuckDB SQL equivalents of the queries in `queries.ingestion`."""


def valid_price_sql(expr: str) -> str:
    """Return a SQL expression that yields the price if it is finite and positive, else null."""
    return f"CASE WHEN isfinite({expr}) AND {expr} > 0 THEN {expr} END"


def finite_sql(expr: str) -> str:
    """Return a SQL expression that yields the value if it is finite, else null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


CURRENT_BARS_SQL = f"""
SELECT asset_id, bar_date,
       {valid_price_sql("open_px")} AS open_px,
       {valid_price_sql("high_px")} AS high_px,
       {valid_price_sql("low_px")} AS low_px,
       {valid_price_sql("close_px")} AS close_px,
       {valid_price_sql("adj_close")} AS adj_close,
       volume
FROM market_bars
QUALIFY row_number() OVER (PARTITION BY asset_id, bar_date ORDER BY bar_id DESC) = 1
"""

LOAD_MARKET_BARS_SQL = f"""
SELECT asset_id, bar_date,
       (row_number() OVER (PARTITION BY asset_id ORDER BY bar_date) - 1)::INTEGER AS pos,
       adj_close
FROM ({CURRENT_BARS_SQL})
WHERE bar_date >= DATE '1995-12-31' AND bar_date < DATE '2024-11-30'
"""

_BAR_FILE_LINES_SQL = r"""
SELECT file_id, asset_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM (
    SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM bar_files
)
"""

BAR_FILE_QUARANTINE_SQL = rf"""
SELECT *,
       CASE WHEN len(string_split(line, ',')) <> 7 THEN 'wrong number of fields'
            WHEN TRY_CAST(regexp_extract(line, '^(\d{{4}}-\d\d-\d\d),', 1) AS DATE) IS NULL
                THEN 'invalid date'
            WHEN NOT regexp_matches(line, '(,(-?\d+(\.\d+)?|null|)){{5}},') THEN 'invalid price'
            WHEN NOT regexp_matches(line, ',(\d{{1,18}}|null|)$') THEN 'invalid volume'
       END AS reason
FROM ({_BAR_FILE_LINES_SQL})
WHERE line NOT IN ('', 'Date,Open,High,Low,Close,Adj Close,Volume') AND reason IS NOT NULL
"""

INGEST_BAR_FILES_SQL = rf"""
WITH valid AS (
    SELECT file_id, asset_id, line_no, string_split(line, ',') AS f
    FROM ({_BAR_FILE_LINES_SQL})
    WHERE regexp_full_match(
        line, '\d{{4}}-\d\d-\d\d(,(-?\d+(\.\d+)?|null|)){{5}},(\d{{1,18}}|null|)')
)
SELECT asset_id, TRY_CAST(f[1] AS DATE) AS bar_date,
       {valid_price_sql("TRY_CAST(f[2] AS DOUBLE)")} AS open_px,
       {valid_price_sql("TRY_CAST(f[3] AS DOUBLE)")} AS high_px,
       {valid_price_sql("TRY_CAST(f[4] AS DOUBLE)")} AS low_px,
       {valid_price_sql("TRY_CAST(f[5] AS DOUBLE)")} AS close_px,
       {valid_price_sql("TRY_CAST(f[6] AS DOUBLE)")} AS adj_close,
       TRY_CAST(f[7] AS BIGINT) AS volume, file_id
FROM valid
WHERE bar_date >= DATE '1995-12-31' AND bar_date < DATE '2024-11-30'
QUALIFY row_number() OVER (PARTITION BY asset_id, bar_date ORDER BY file_id DESC, line_no DESC) = 1
"""

MERGE_BAR_DOWNLOADS_SQL = f"""
WITH both_sides AS (
    SELECT *, false AS is_download FROM ({CURRENT_BARS_SQL})
    UNION ALL
    SELECT * EXCLUDE (file_id), true FROM ({INGEST_BAR_FILES_SQL})
)
SELECT * EXCLUDE (is_download),
       CASE WHEN count(*) OVER (PARTITION BY asset_id, bar_date) = 2 THEN 'replaced'
            WHEN is_download THEN 'added' ELSE 'kept' END AS origin
FROM both_sides
QUALIFY row_number() OVER (PARTITION BY asset_id, bar_date ORDER BY is_download DESC) = 1
"""

LOAD_RISK_FREE_RATES_SQL = r"""
WITH typed AS (
    SELECT row_no,
           CASE WHEN regexp_full_match(trim(date_text, ' '), '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(trim(date_text, ' ') AS DATE) END AS rate_date,
           CASE WHEN regexp_full_match(trim(rate_text, ' '), '-?\d+(\.\d+)?')
                THEN TRY_CAST(trim(rate_text, ' ') AS DOUBLE) END AS rate_pct
    FROM rate_sheet
)
SELECT row_no, (row_number() OVER (ORDER BY row_no) - 1)::INTEGER AS pos,
       rate_date, rate_pct, rate_pct / 200 AS rf_6m
FROM typed
WHERE rate_date BETWEEN DATE '1995-12-31' AND DATE '2024-10-31'
"""

UNPIVOT_PANEL_SQL = f"""
SELECT sheet_id, row_date, series,
       CASE series WHEN 'index_level' THEN 'index' WHEN 'bond_yield' THEN 'yield'
            ELSE 'stock' END AS series_kind,
       CASE WHEN series_kind = 'stock' THEN {valid_price_sql("cell")}
            ELSE {finite_sql("cell")} END AS amount
FROM (SELECT DISTINCT * FROM wide_panel)
UNPIVOT INCLUDE NULLS (cell FOR series IN (COLUMNS(* EXCLUDE (sheet_id, row_date))))
"""

TRADES_SQL = """
SELECT DISTINCT tick_id, asset_id, tick_ts, price, quantity
FROM price_ticks
WHERE isfinite(price) AND price > 0
"""

MONTHLY_BARS_SQL = f"""
SELECT asset_id, date_trunc('month', tick_ts)::DATE AS bar_date,
       first(price ORDER BY tick_ts, tick_id) AS open_px,
       max(price) AS high_px, min(price) AS low_px,
       last(price ORDER BY tick_ts, tick_id) AS close_px,
       sum(coalesce(quantity, 0))::BIGINT AS volume, count(*) AS n_ticks
FROM ({TRADES_SQL})
GROUP BY 1, 2
"""

UPSERT_ALLOCATIONS_SQL = """
SELECT DISTINCT basket_id, rebalance_date, kind, asset_id, weight, run_id
FROM weight_updates
QUALIFY run_id = max(run_id) OVER (PARTITION BY basket_id, rebalance_date, kind)
UNION ALL
SELECT basket_id, rebalance_date, kind, asset_id, weight, NULL
FROM weight_history ANTI JOIN weight_updates USING (basket_id, rebalance_date, kind)
"""
