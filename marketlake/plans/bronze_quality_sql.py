"""Independent DuckDB SQL for the bronze metrics, reports and run-log views."""

_CLOSE_NULL = "(close IS NULL OR NOT (isfinite(close) OR isinf(close)))"
_LATEST = "(SELECT max(ingestion_date) FROM price_bars)"

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM price_bars"
DISTINCT_COUNT_SQL = "SELECT count(DISTINCT symbol) AS assets FROM price_bars"
DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM price_bars WHERE symbol IS NOT NULL"
NULL_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
       count(*) FILTER (WHERE date IS NULL) AS null_trade_date,
       count(*) FILTER (WHERE {_CLOSE_NULL}) AS null_close,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume
FROM price_bars"""
DUPLICATE_ROWS_SQL = """
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicated_trade_records
FROM (SELECT count(*) AS n FROM price_bars GROUP BY symbol, date)"""
DUPLICATE_KEYS_SQL = """
SELECT count(*) FILTER (WHERE n > 1) AS duplicated_keys
FROM (SELECT count(*) AS n FROM price_bars GROUP BY symbol, date)"""
DATE_RANGE_SQL = "SELECT min(date) AS min_trade_date, max(date) AS max_trade_date FROM price_bars"
MISSING_ASSETS_SQL = f"""
SELECT DISTINCT symbol FROM watchlist
WHERE symbol IS NOT NULL AND symbol NOT IN (
  SELECT symbol FROM price_bars WHERE ingestion_date = {_LATEST} AND symbol IS NOT NULL)"""
BRONZE_REPORT_SQL = f"""
WITH batch AS (SELECT * FROM price_bars WHERE ingestion_date = {_LATEST}),
expected AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL),
missing AS (SELECT symbol FROM expected WHERE symbol NOT IN (SELECT symbol FROM batch WHERE symbol IS NOT NULL)),
m AS (
  SELECT count(*) AS rows_ingested,
         (SELECT count(*) FROM expected) AS expected_assets,
         count(DISTINCT symbol) AS assets_processed,
         (SELECT coalesce(list_sort(list(symbol)), []) FROM missing) AS missing_assets,
         count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
         count(*) FILTER (WHERE date IS NULL) AS null_trade_date,
         count(*) FILTER (WHERE {_CLOSE_NULL}) AS null_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume,
         (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) n FROM batch GROUP BY symbol, date))
           AS duplicated_trade_records,
         min(date) AS min_trade_date, max(date) AS max_trade_date
  FROM batch)
SELECT 'bronze' AS layer,
       CASE WHEN len(missing_assets) > 0 OR null_symbol > 0 OR null_trade_date > 0 OR null_close > 0
                 OR null_volume > 0 OR duplicated_trade_records > 0 THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       *
FROM m"""
PARTITION_INVENTORY_SQL = """
SELECT ingestion_date, count(*) AS rows, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS null_timestamp_rows,
       min(date) AS min_trade_date, max(date) AS max_trade_date
FROM price_bars GROUP BY ingestion_date"""
BAR_REVISIONS_SQL = f"""
SELECT symbol, date AS trade_date,
       count(DISTINCT CASE WHEN NOT {_CLOSE_NULL} THEN close END) AS versions,
       min(CASE WHEN NOT {_CLOSE_NULL} THEN close END) AS min_close,
       max(CASE WHEN NOT {_CLOSE_NULL} THEN close END) AS max_close,
       count(DISTINCT ingestion_timestamp) AS runs
FROM price_bars WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
HAVING count(DISTINCT CASE WHEN NOT {_CLOSE_NULL} THEN close END) >= 2"""
CATCH_UP_RUNS_SQL = """
SELECT logical_date, count(*) AS tries, arg_max(state, (try_number, started_at)) AS last_state
FROM scheduler_runs GROUP BY logical_date
HAVING count(*) FILTER (WHERE state = 'success') = 0"""
FETCH_ERROR_SUMMARY_SQL = """
SELECT run_id, outcome, count(*) AS attempts, count(DISTINCT symbol) AS symbols, avg(latency_ms) AS avg_latency_ms
FROM fetch_attempts GROUP BY run_id, outcome"""
RUN_COVERAGE_SQL = """
WITH expected AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
SELECT r.run_id, r.logical_date, r.state,
       (SELECT count(*) FROM price_bars b WHERE b.ingestion_timestamp = r.started_at) AS bar_rows,
       (SELECT count(DISTINCT symbol) FROM price_bars b WHERE b.ingestion_timestamp = r.started_at) AS symbols_fetched,
       (SELECT count(*) FROM expected) AS expected_assets,
       (SELECT count(*) FROM expected e WHERE NOT EXISTS (
          SELECT 1 FROM price_bars b WHERE b.ingestion_timestamp = r.started_at AND b.symbol = e.symbol))
         AS missing_assets
FROM scheduler_runs r"""
RESTART_STOPPED_RUN_SQL = """
WITH expected AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
SELECT r.run_id, r.logical_date, e.symbol
FROM scheduler_runs r, expected e
WHERE r.state = 'running' AND r.ended_at IS NULL AND NOT EXISTS (
  SELECT 1 FROM price_bars b WHERE b.ingestion_timestamp = r.started_at AND b.symbol = e.symbol)"""

WRITE_REPORT_SQL = f"SELECT *, {_LATEST} AS ingestion_date FROM (" + BRONZE_REPORT_SQL + ")"

BRONZE_REPORTS_BY_RUN_SQL = f"""
WITH expected AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL),
runs AS (SELECT DISTINCT ingestion_date FROM price_bars WHERE ingestion_date IS NOT NULL),
missing AS (
  SELECT r.ingestion_date, list_sort(list(e.symbol)) AS missing_assets
  FROM runs r, expected e
  WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.ingestion_date = r.ingestion_date AND b.symbol = e.symbol)
  GROUP BY r.ingestion_date),
dups AS (
  SELECT ingestion_date, CAST(sum(n - 1) AS BIGINT) AS duplicated_trade_records
  FROM (SELECT ingestion_date, count(*) AS n FROM price_bars GROUP BY ingestion_date, symbol, date)
  GROUP BY ingestion_date),
m AS (
  SELECT b.ingestion_date, count(*) AS rows_ingested, (SELECT count(*) FROM expected) AS expected_assets,
         count(DISTINCT symbol) AS assets_processed,
         coalesce(any_value(mi.missing_assets), []) AS missing_assets,
         count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
         count(*) FILTER (WHERE date IS NULL) AS null_trade_date,
         count(*) FILTER (WHERE {_CLOSE_NULL}) AS null_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume,
         any_value(d.duplicated_trade_records) AS duplicated_trade_records,
         min(date) AS min_trade_date, max(date) AS max_trade_date
  FROM price_bars b LEFT JOIN missing mi ON mi.ingestion_date = b.ingestion_date
  LEFT JOIN dups d ON d.ingestion_date = b.ingestion_date
  WHERE b.ingestion_date IS NOT NULL
  GROUP BY b.ingestion_date)
SELECT ingestion_date, 'bronze' AS layer,
       CASE WHEN len(missing_assets) > 0 OR null_symbol > 0 OR null_trade_date > 0 OR null_close > 0
                 OR null_volume > 0 OR duplicated_trade_records > 0 THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       rows_ingested, expected_assets, assets_processed, missing_assets, null_symbol, null_trade_date,
       null_close, null_volume, duplicated_trade_records, min_trade_date, max_trade_date
FROM m"""

_P = "CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END"
BAR_ANOMALIES_SQL = """
WITH b AS (
  SELECT symbol, date AS trade_date, ingestion_timestamp, ingestion_date,
         {o} AS open, {h} AS high, {l} AS low, {c} AS close, volume FROM price_bars),
flags AS (
  SELECT *, unnest([
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN close > high THEN 'close_above_high' END,
    CASE WHEN close < low THEN 'close_below_low' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
    CASE WHEN volume = 0 THEN 'zero_volume' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END]) AS rule
  FROM b)
SELECT symbol, trade_date, ingestion_timestamp, ingestion_date, rule, open, high, low, close, volume
FROM flags WHERE rule IS NOT NULL""".format(
    o=_P.format(c="open"), h=_P.format(c="high"), l=_P.format(c="low"), c=_P.format(c="close")
)

SYMBOL_COVERAGE_GAPS_SQL = """
WITH markets AS (
  SELECT symbol, CASE WHEN count(DISTINCT market) = 1 THEN max(market) END AS market
  FROM watchlist WHERE symbol IS NOT NULL GROUP BY symbol),
days AS (
  SELECT DISTINCT b.symbol, CAST(b.date AS DATE) AS trade_date, m.market
  FROM price_bars b JOIN markets m ON b.symbol = m.symbol
  WHERE b.date IS NOT NULL AND m.market IS NOT NULL),
calendar AS (SELECT DISTINCT market, trade_date FROM days),
spans AS (
  SELECT symbol, market, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
         count(*) AS bar_days
  FROM days GROUP BY symbol, market)
SELECT s.symbol, s.market, s.first_trade_date, s.last_trade_date,
       (SELECT count(*) FROM calendar c WHERE c.market = s.market
          AND c.trade_date BETWEEN s.first_trade_date AND s.last_trade_date) AS expected_days,
       s.bar_days,
       (SELECT count(*) FROM calendar c WHERE c.market = s.market
          AND c.trade_date BETWEEN s.first_trade_date AND s.last_trade_date) - s.bar_days AS missing_days
FROM spans s"""
