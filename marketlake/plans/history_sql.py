"""Independent DuckDB SQL for the run-history queries.

Written the brute-force way: every run date is paired with all bronze rows
ingested up to it, and the whole silver computation is repeated per run.
"""

from marketlake.plans.silver_gold_sql import ALL_TYPES, alerts_from, gold_report_sql, pipeline

_AS_OF = """as_of AS (
  SELECT r.run_date, p.* FROM (SELECT DISTINCT ingestion_date AS run_date FROM price_bars
                              WHERE ingestion_date IS NOT NULL) r
  JOIN price_bars p ON p.ingestion_date <= r.run_date),"""

_HISTORY = "WITH " + _AS_OF + pipeline("as_of", "run_date, ")

SNAPSHOT_HISTORY_SQL = _HISTORY + "\nSELECT * FROM snapshot"

RANKING_PER_RUN_SQL = _HISTORY + "\nSELECT * FROM ranking"

RANKING_ALL_RUNS_SQL = _HISTORY + """
SELECT symbol, trade_date, close, volume, return_1d, sma_7, sma_30, volatility_7d, return_30d,
       trend_signal, score_final,
       CAST(row_number() OVER (ORDER BY score_final DESC NULLS LAST, return_30d DESC NULLS LAST,
            volatility_7d ASC NULLS LAST, symbol ASC NULLS LAST, trade_date DESC NULLS LAST) AS BIGINT) AS rank_position
FROM scores"""

ALERTS_ALL_RUNS_SQL = _HISTORY + "\n" + alerts_from("snapshot", ALL_TYPES)

STREAM_MARKET_ALERTS_SQL = _HISTORY + "\n" + alerts_from("snapshot", ALL_TYPES, keep="run_date, ")

GOLD_REPORT_ALL_RUNS_SQL = (
    _HISTORY
    + """,
ranking_all AS ("""
    + RANKING_ALL_RUNS_SQL[len(_HISTORY):]
    + "),\nalerts_all AS ("
    + alerts_from("snapshot", ALL_TYPES)
    + "),"
    + gold_report_sql("ranking_all", "alerts_all")
)

GOLD_SCOPE_COMPARISON_SQL = _HISTORY + """,
alerts AS (""" + alerts_from("snapshot", ALL_TYPES, keep="run_date, ") + """),
per_run AS (
  SELECT s.run_date, s.n AS latest_ranking_rows, coalesce(a.n, 0) AS latest_alert_rows, coalesce(k.n, 0) AS new_keys
  FROM (SELECT run_date, count(*) AS n FROM snapshot GROUP BY run_date) s
  LEFT JOIN (SELECT run_date, count(*) AS n FROM alerts GROUP BY run_date) a ON a.run_date = s.run_date
  LEFT JOIN (SELECT run_date, count(*) AS n FROM (
               SELECT min(run_date) AS run_date FROM alerts GROUP BY symbol, trade_date, alert_type)
             GROUP BY run_date) k ON k.run_date = s.run_date)
SELECT run_date, latest_ranking_rows,
       CAST(sum(latest_ranking_rows) OVER w AS BIGINT) AS all_runs_ranking_rows,
       latest_alert_rows,
       CAST(sum(latest_alert_rows) OVER w AS BIGINT) AS all_runs_alert_rows,
       CAST(sum(latest_alert_rows) OVER w - sum(new_keys) OVER w AS BIGINT) AS repeated_alerts
FROM per_run
WINDOW w AS (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
