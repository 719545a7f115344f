"""Independent DuckDB SQL for the vendor-export queries."""

_T = "regexp_replace(date, '^\\s+|\\s+$', '', 'g')"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PARSED = f"""(CASE
  WHEN regexp_full_match({_T}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({_T}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({_T}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_TIME}')
    THEN CAST(try_strptime(substr({_T}, 1, 10), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({_T}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_TIME}[+-]([01][0-9]|2[0-3]):[0-5][0-9]')
    THEN CAST(try_strptime(substr({_T}, 1, 10), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({_T}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({_T}, '%d/%m/%Y') AS DATE)
END)"""


def _num(c: str) -> str:
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}"


LEGACY_ROWS = f"""legacy AS (
  SELECT {_PARSED} AS date, {_num('open')}, {_num('high')}, {_num('low')}, {_num('close')}, {_num('adj_close')},
         TRY_CAST(round(CASE WHEN isfinite(volume) OR isinf(volume) THEN volume END) AS BIGINT) AS volume, symbol
  FROM legacy_bars)"""

COERCE_DATES_SQL = f"""
SELECT date_text, trade_date, trade_date IS NOT NULL AS valid FROM (
  SELECT DISTINCT date AS date_text, {_PARSED} AS trade_date FROM legacy_bars)"""

FETCH_HISTORY_SQL = f"""
WITH {LEGACY_ROWS}
SELECT * FROM legacy
WHERE date > DATE '2026-03-13' - INTERVAL 6 MONTH AND date <= DATE '2026-03-13'
  AND symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)"""

SCAN_BRONZE_SQL = f"""
WITH {LEGACY_ROWS}
SELECT date, open, high, low, CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close, adj_close, volume, symbol,
       ingestion_timestamp, ingestion_date FROM price_bars
UNION ALL
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS ingestion_timestamp, CAST(NULL AS DATE) AS ingestion_date FROM legacy"""
