"""Independent DuckDB SQL for the analyses, written out step by step with joins and ranked rows."""

from marketlake.plans.history_sql import RANKING_PER_RUN_SQL
from marketlake.plans.silver_gold_sql import ALL_TYPES, alerts_from, pipeline
from marketlake.plans.vendor_export_sql import LEGACY_ROWS

_AS_OF_BARS = """
WITH dates AS (SELECT DISTINCT ingestion_date AS as_of FROM price_bars),
bars AS (SELECT symbol, date AS trade_date, CASE WHEN NOT isnan(close) THEN close END AS close, volume, ingestion_timestamp, ingestion_date
         FROM price_bars),
as_of_bars AS (
  SELECT as_of, symbol, trade_date, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, symbol, trade_date
                ORDER BY (close IS NOT NULL AND volume IS NOT NULL) DESC, ingestion_timestamp DESC NULLS LAST,
                         close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM dates JOIN bars ON ingestion_date <= as_of) WHERE rn = 1)"""

BAR_VERSIONS_SQL = _AS_OF_BARS + """,
marked AS (
  SELECT *, lag(as_of) OVER w IS NULL OR close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w AS new
  FROM as_of_bars WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY as_of))
SELECT symbol, trade_date, close, volume, as_of AS valid_from,
       lead(as_of) OVER (PARTITION BY symbol, trade_date ORDER BY as_of) AS valid_to
FROM marked WHERE new"""

ALERT_EPISODES_SQL = "WITH" + pipeline() + """,
series AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM features WHERE trade_date IS NOT NULL),
fired AS (SELECT a.*, s.rn FROM (""" + alerts_from("series", ALL_TYPES) + """) a
  JOIN series s ON s.symbol IS NOT DISTINCT FROM a.symbol AND s.trade_date = a.trade_date),
started AS (
  SELECT f.*, CASE WHEN f.alert_type = 'HIGH_VOLATILITY' THEN volatility_7d ELSE return_30d END AS metric,
         sum(CASE WHEN before.rn IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY f.symbol, f.alert_type ORDER BY f.rn) AS episode
  FROM fired f LEFT JOIN (SELECT symbol, alert_type, rn FROM fired) before
    ON before.symbol IS NOT DISTINCT FROM f.symbol AND before.alert_type = f.alert_type AND before.rn = f.rn - 1),
ends AS (SELECT symbol, max(trade_date) AS newest FROM series GROUP BY symbol)
SELECT e.symbol, alert_type, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS trading_days,
       CASE WHEN alert_type = 'STRONG_NEGATIVE_RETURN' THEN min(metric) ELSE max(metric) END AS peak,
       CASE WHEN alert_type = 'STRONG_NEGATIVE_RETURN' THEN arg_min(severity, metric) ELSE arg_max(severity, metric) END AS severity,
       max(trade_date) = any_value(newest) AS ongoing
FROM started e JOIN ends n ON n.symbol IS NOT DISTINCT FROM e.symbol
GROUP BY e.symbol, alert_type, episode"""

ASSET_RISK_SQL = "WITH" + pipeline() + """,
known AS (SELECT * FROM dedup WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0),
daily AS (
  SELECT symbol, trade_date, close, close / lag(close) OVER w - 1 AS r, close / max(close) OVER w - 1 AS fall
  FROM known WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
common AS (
  SELECT d.symbol, count(*) AS common_days, covar_samp(d.r, m.r) AS c, var_samp(m.r) AS vm, var_samp(d.r) AS vd
  FROM daily d JOIN daily m ON m.symbol = 'QBX11.SA' AND m.trade_date = d.trade_date
  WHERE d.r IS NOT NULL AND m.r IS NOT NULL GROUP BY d.symbol)
SELECT d.symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS total_return, stddev_samp(r) AS volatility,
       min(fall) AS max_drawdown, coalesce(any_value(common_days), 0) AS common_days,
       any_value(CASE WHEN vm > 0 THEN c / vm END) AS beta,
       any_value(CASE WHEN vm > 0 AND vd > 0 THEN c / sqrt(vm * vd) END) AS correlation
FROM daily d LEFT JOIN common USING (symbol) GROUP BY d.symbol"""

RANKING_BACKTEST_SQL = "WITH ranked AS (" + RANKING_PER_RUN_SQL + """),
runs AS (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_run, n
         FROM (SELECT run_date, count(*) AS n FROM ranked GROUP BY run_date)),
forward AS (
  SELECT a.run_date, CAST(1 + (5 * (a.rank_position - 1)) // n AS INTEGER) AS fifth, b.close / a.close - 1 AS r
  FROM ranked a JOIN runs USING (run_date) JOIN ranked b ON b.run_date = next_run AND b.symbol = a.symbol
  WHERE b.trade_date > a.trade_date AND a.close > 0 AND b.close > 0)
SELECT run_date, fifth, count(*) AS assets, avg(r) AS mean_return, avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS share_up
FROM forward GROUP BY run_date, fifth"""

_PRICES = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in ("open", "high", "low", "close"))

PERIOD_BARS_SQL = f"""
WITH clean AS (SELECT symbol, date, {_PRICES}, volume, ingestion_timestamp FROM price_bars WHERE symbol IS NOT NULL AND date IS NOT NULL),
days AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
      ORDER BY (close IS NOT NULL AND volume IS NOT NULL) DESC, ingestion_timestamp DESC NULLS LAST, close DESC NULLS LAST,
               volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn FROM clean) WHERE rn = 1),
spread AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS period_start FROM days
  UNION ALL SELECT *, 'month' AS period, CAST(date_trunc('month', date) AS DATE) AS period_start FROM days)
SELECT symbol, period, period_start,
       arg_min(open, date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) FILTER (close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
FROM spread GROUP BY symbol, period, period_start"""


def _winners(source: str) -> str:
    return f"""
  SELECT * FROM (
    SELECT s AS symbol, date AS trade_date, c AS close, volume, row_number() OVER (PARTITION BY s, date
        ORDER BY (c IS NOT NULL AND volume IS NOT NULL) DESC, ts DESC NULLS LAST, c DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM (SELECT translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS s, date,
                 CASE WHEN NOT isnan(close) THEN close END AS c, volume, {source})
    WHERE date IS NOT NULL AND s <> '') WHERE rn = 1"""


UNIFY_SOURCES_SQL = f"""
WITH {LEGACY_ROWS},
b AS ({_winners("ingestion_timestamp AS ts FROM price_bars")}),
l AS ({_winners("CAST(NULL AS TIMESTAMPTZ) AS ts FROM legacy")}),
merged AS (
  SELECT coalesce(b.symbol, l.symbol) AS symbol, coalesce(b.trade_date, l.trade_date) AS trade_date,
         b.symbol IS NULL OR ((b.close IS NULL OR b.volume IS NULL) AND l.close IS NOT NULL AND l.volume IS NOT NULL) AS old,
         b.close AS bc, b.volume AS bv, l.close AS lc, l.volume AS lv
  FROM b FULL JOIN l ON b.symbol = l.symbol AND b.trade_date = l.trade_date)
SELECT symbol, trade_date, CASE WHEN old THEN lc ELSE bc END AS close, CASE WHEN old THEN lv ELSE bv END AS volume,
       CASE WHEN old THEN 'legacy' ELSE 'bronze' END AS source, bc AS bronze_close, lc AS legacy_close, lc / NULLIF(bc, 0) - 1 AS difference
FROM merged"""

FAILING_SYMBOLS_SQL = """
WITH calls AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY requested_at, attempt_id) AS rn FROM fetch_attempts),
ends AS (SELECT symbol, max(rn) AS newest, coalesce(max(rn) FILTER (outcome = 'ok'), 0) AS ok FROM calls GROUP BY symbol)
SELECT c.symbol, min(requested_at) FILTER (rn > ok) AS failing_since, count(*) FILTER (rn > ok) AS failed_calls,
       max(requested_at) FILTER (rn = ok) AS last_ok_at, max(outcome) FILTER (rn = newest) AS last_outcome,
       max(error_text) FILTER (rn = newest) AS last_error
FROM calls c JOIN ends USING (symbol) WHERE newest > ok GROUP BY c.symbol"""

ABNORMAL_MOVES_SQL = "WITH" + pipeline() + """,
daily AS (
  SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r
  FROM dedup WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close > 0),
common AS (
  SELECT d.symbol, d.trade_date, d.r, m.r AS m, row_number() OVER (PARTITION BY d.symbol ORDER BY d.trade_date) AS rn
  FROM daily d JOIN daily m ON m.symbol = 'QBX11.SA' AND m.trade_date = d.trade_date
  WHERE d.symbol <> 'QBX11.SA' AND d.r IS NOT NULL AND m.r IS NOT NULL),
past AS (
  SELECT c.symbol, c.rn, p.r, p.m FROM common c JOIN common p ON p.symbol = c.symbol AND p.rn BETWEEN c.rn - 60 AND c.rn - 1 WHERE c.rn > 60),
lines AS (
  SELECT symbol, rn, regr_slope(r, m) AS slope, regr_intercept(r, m) AS start FROM past GROUP BY symbol, rn HAVING min(m) < max(m)),
spread AS (
  SELECT symbol, rn, any_value(slope) AS slope, any_value(start) AS start, sqrt(sum((r - start - slope * m) ** 2) / 58) AS s
  FROM past JOIN lines USING (symbol, rn) GROUP BY symbol, rn)
SELECT symbol, trade_date, r AS daily_return, m AS benchmark_return, start + slope * m AS expected_return, (r - start - slope * m) / s AS score
FROM common JOIN spread USING (symbol, rn) WHERE s >= 1e-9 AND abs((r - start - slope * m) / s) > 3"""

QUALITY_DRIFT_SQL = """
WITH bars AS (SELECT symbol, CAST(date AS DATE) AS day, CASE WHEN NOT isnan(close) THEN close END AS close, volume, ingestion_timestamp, ingestion_date AS run
              FROM price_bars),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run, symbol, day
      ORDER BY (close IS NOT NULL AND volume IS NOT NULL) DESC, ingestion_timestamp DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM bars) WHERE rn = 1),
runs AS (SELECT run, lag(run) OVER (ORDER BY run) AS previous FROM (SELECT DISTINCT run FROM bars)),
changes AS (
  SELECT w.run, avg(CASE WHEN w.close IS DISTINCT FROM p.close THEN 1.0 ELSE 0.0 END) AS share
  FROM winners w JOIN runs USING (run) JOIN winners p
    ON p.run = runs.previous AND p.symbol IS NOT DISTINCT FROM w.symbol AND p.day IS NOT DISTINCT FROM w.day GROUP BY w.run),
counts AS (
  SELECT run, count(*) AS n, count(DISTINCT symbol) AS symbols, count(*) FILTER (close IS NULL OR volume IS NULL) AS gaps FROM bars GROUP BY run),
firsts AS (SELECT run, count(*) AS bars FROM winners GROUP BY run),
measured AS (
  SELECT run, 'rows' AS metric, CAST(n AS DOUBLE) AS value FROM counts
  UNION ALL SELECT run, 'symbols', symbols FROM counts
  UNION ALL SELECT run, 'null_share', gaps / n FROM counts
  UNION ALL SELECT run, 'repeat_share', (n - bars) / n FROM counts JOIN firsts USING (run)
  UNION ALL SELECT run, 'changed_share', share FROM runs LEFT JOIN changes USING (run)),
compared AS (
  SELECT *, median(value) OVER (PARTITION BY metric ORDER BY run ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS typical FROM measured)
SELECT run AS run_date, metric, value, typical,
       coalesce(CASE WHEN metric IN ('rows', 'symbols') THEN value < 0.8 * typical ELSE value > 2 * typical END, false) AS alarm
FROM compared"""
