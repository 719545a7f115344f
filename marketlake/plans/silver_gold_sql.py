"""Independent DuckDB SQL for the silver and gold computations.

Each constant states, over views named like the input tables, what the
query of the same name in ``silver_gold`` returns. They are written
directly from the definitions (window functions with ``row_number`` where
the library uses aggregates, rounding where the library uses a tolerance)
so that the tests compare two independent formulations.
"""

_CLEAN_CLOSE = "CASE WHEN isfinite(close) OR isinf(close) THEN close END"


def pipeline(source: str = "price_bars", by: str = "") -> str:
    """CTEs bars, dedup, features, snapshot, scores and ranking over ``source``.

    ``source`` is a relation with bronze columns; ``by`` is an extra series key
    (for example ``"run_date, "``) that partitions every window and ranking.
    """
    return f"""
bars AS (
  SELECT {by}symbol, CAST(date AS DATE) AS trade_date, {_CLEAN_CLOSE} AS close,
         CAST(volume AS BIGINT) AS volume, ingestion_timestamp
  FROM {source}),
ranked_bars AS (
  SELECT *, row_number() OVER (
      PARTITION BY {by}symbol, trade_date
      ORDER BY (close IS NOT NULL AND volume IS NOT NULL) DESC,
               ingestion_timestamp DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM bars),
dedup AS (SELECT {by}symbol, trade_date, close, volume, ingestion_timestamp FROM ranked_bars WHERE rn = 1),
with_returns AS (
  SELECT {by}symbol, trade_date, close, volume,
         close / NULLIF(lag(close, 1) OVER w, 0) - 1 AS return_1d,
         close / NULLIF(lag(close, 30) OVER w, 0) - 1 AS return_30d,
         avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
         avg(close) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sma_30
  FROM dedup
  WINDOW w AS (PARTITION BY {by}symbol ORDER BY trade_date ASC NULLS LAST)),
features AS (
  SELECT *, stddev_samp(return_1d) OVER (
      PARTITION BY {by}symbol ORDER BY trade_date ASC NULLS LAST
      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatility_7d
  FROM with_returns),
snapshot AS (
  SELECT {by}symbol, trade_date, close, volume, return_1d, return_30d, sma_7, sma_30, volatility_7d
  FROM (SELECT *, row_number() OVER (PARTITION BY {by}symbol ORDER BY trade_date DESC NULLS LAST) AS rn
        FROM features) WHERE rn = 1),
scored AS (
  SELECT *, CAST(CASE WHEN round(sma_7, 9) > round(sma_30, 9) THEN 1 ELSE 0 END AS INTEGER) AS trend_signal
  FROM snapshot),
scores AS (
  SELECT *, coalesce(return_30d, 0) - coalesce(volatility_7d, 0) + trend_signal AS score_final FROM scored),
ranking AS (
  SELECT {by}symbol, trade_date, close, volume, return_1d, sma_7, sma_30, volatility_7d, return_30d,
         trend_signal, score_final,
         CAST(row_number() OVER ({('PARTITION BY ' + by.rstrip(', ')) if by else ''}
              ORDER BY score_final DESC NULLS LAST, return_30d DESC NULLS LAST,
              volatility_7d ASC NULLS LAST, symbol ASC NULLS LAST, trade_date DESC NULLS LAST) AS BIGINT)
           AS rank_position
  FROM scores)"""


# The whole chain over price_bars; each query selects the CTE it states.
# (Averages are compared after rounding to nine places, which removes
# summation noise without merging genuinely different averages of prices.)
_CHAIN = pipeline()


def _pct(col: str) -> str:
    x = f"round(({col} * 100) * 100) / 100"
    return f"(CASE WHEN {x} = 0 AND {col} * 100 < 0 THEN '-0.0' ELSE CAST({x} AS VARCHAR) END)"


def alerts_from(source: str, types: tuple[str, ...], keep: str = "") -> str:
    parts = {
        "HIGH_VOLATILITY": f"""
  SELECT {keep}symbol, trade_date, volatility_7d, return_30d, 'HIGH_VOLATILITY' AS alert_type,
         concat('Volatilidade de 7 dias em ', {_pct('volatility_7d')}, '%, com retorno de 30 dias de ',
                {_pct('return_30d')}, '%') AS alert_description,
         CASE WHEN volatility_7d > 0.10 THEN 'HIGH' WHEN volatility_7d > 0.07 THEN 'MEDIUM' ELSE 'LOW' END AS severity
  FROM {source} WHERE volatility_7d > 0.03""",
        "STRONG_NEGATIVE_RETURN": f"""
  SELECT {keep}symbol, trade_date, volatility_7d, return_30d, 'STRONG_NEGATIVE_RETURN' AS alert_type,
         concat('Retorno de 30 dias de ', {_pct('return_30d')}, '%, indicando queda relevante') AS alert_description,
         CASE WHEN return_30d <= -0.20 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
  FROM {source} WHERE return_30d < -0.10""",
        "STRONG_POSITIVE_RETURN": f"""
  SELECT {keep}symbol, trade_date, volatility_7d, return_30d, 'STRONG_POSITIVE_RETURN' AS alert_type,
         concat('Retorno de 30 dias de ', {_pct('return_30d')}, '%, indicando alta relevante') AS alert_description,
         CASE WHEN return_30d >= 0.20 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
  FROM {source} WHERE return_30d > 0.10""",
    }
    return "\nUNION ALL".join(parts[t] for t in types)


ALL_TYPES = ("HIGH_VOLATILITY", "STRONG_NEGATIVE_RETURN", "STRONG_POSITIVE_RETURN")

PROJECT_BARS_SQL = "WITH" + _CHAIN + "\nSELECT * FROM bars"
SILVER_BUILD_SQL = "WITH" + _CHAIN + "\nSELECT * FROM snapshot"
GOLD_BUILD_SQL = "WITH" + _CHAIN + "\nSELECT * FROM ranking"
DEDUP_BARS_SQL = "WITH" + _CHAIN + "\nSELECT * FROM dedup"
MARKET_FEATURES_SQL = "WITH" + _CHAIN + "\nSELECT * FROM features"
RETURN_1D_SQL = "WITH" + _CHAIN + "\nSELECT symbol, trade_date, return_1d FROM features"
RETURN_30D_SQL = "WITH" + _CHAIN + "\nSELECT symbol, trade_date, return_30d FROM features"
SMA_7_SQL = "WITH" + _CHAIN + "\nSELECT symbol, trade_date, sma_7 FROM features"
SMA_30_SQL = "WITH" + _CHAIN + "\nSELECT symbol, trade_date, sma_30 FROM features"
VOLATILITY_7D_SQL = "WITH" + _CHAIN + "\nSELECT symbol, trade_date, volatility_7d FROM features"
LATEST_SNAPSHOT_SQL = "WITH" + _CHAIN + "\nSELECT * FROM snapshot"
SORT_FEATURES_SQL = "WITH" + _CHAIN + "\nSELECT * FROM features ORDER BY symbol ASC NULLS LAST, trade_date ASC NULLS LAST"
TREND_SIGNAL_SQL = "WITH" + _CHAIN + "\nSELECT symbol, trade_date, sma_7, sma_30, trend_signal FROM scored"
SCORE_FINAL_SQL = "WITH" + _CHAIN + "\nSELECT symbol, trade_date, return_30d, volatility_7d, trend_signal, score_final FROM scores"
ASSET_RANKING_SQL = "WITH" + _CHAIN + "\nSELECT * FROM ranking"
RANK_POSITION_SQL = "WITH" + _CHAIN + "\nSELECT symbol, trade_date, score_final, rank_position FROM ranking"
TOP_K_ASSETS_SQL = "WITH" + _CHAIN + "\nSELECT * FROM ranking WHERE rank_position <= 10"
MARKET_ALERTS_SQL = "WITH" + _CHAIN + "\n" + alerts_from("snapshot", ALL_TYPES)
ALERT_HIGH_VOLATILITY_SQL = "WITH" + _CHAIN + "\n" + alerts_from("features", ("HIGH_VOLATILITY",))
ALERT_NEGATIVE_RETURN_SQL = "WITH" + _CHAIN + "\n" + alerts_from("features", ("STRONG_NEGATIVE_RETURN",))
ALERT_POSITIVE_RETURN_SQL = "WITH" + _CHAIN + "\n" + alerts_from("features", ("STRONG_POSITIVE_RETURN",))
ALERT_SUMMARY_SQL = (
    "WITH" + _CHAIN + ",\nalerts AS (" + alerts_from("snapshot", ALL_TYPES) + ")\n"
    "SELECT alert_type, severity, count(*) AS alert_rows, count(DISTINCT symbol) AS assets "
    "FROM alerts GROUP BY alert_type, severity"
)
DOMAIN_VIOLATIONS_SQL = (
    "WITH" + _CHAIN + ",\nalerts AS (" + alerts_from("snapshot", ALL_TYPES) + ")\n"
    "SELECT CAST(count(*) FILTER (WHERE alert_type NOT IN ('HIGH_VOLATILITY','STRONG_NEGATIVE_RETURN','STRONG_POSITIVE_RETURN')) AS BIGINT) AS invalid_alert_types, "
    "CAST(count(*) FILTER (WHERE severity NOT IN ('LOW','MEDIUM','HIGH')) AS BIGINT) AS invalid_severity FROM alerts"
)
RANGE_VIOLATIONS_SQL = (
    "WITH" + _CHAIN + "\nSELECT CAST(count(*) FILTER (WHERE rank_position < 1) AS BIGINT) AS invalid_rank_positions, "
    "CAST((SELECT count(*) FROM (SELECT rank_position FROM ranking GROUP BY rank_position HAVING count(*) > 1)) AS BIGINT) "
    "AS duplicated_ranks FROM ranking"
)
SNAPSHOT_COUNT_SQL = (
    "WITH" + _CHAIN + "\nSELECT CAST(count(DISTINCT symbol) + max(CASE WHEN symbol IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
    "AS snapshot_rows, CAST(count(DISTINCT symbol) AS BIGINT) AS assets_processed FROM features"
)
STALE_SNAPSHOTS_SQL = (
    "WITH" + _CHAIN + "\nSELECT symbol, trade_date, CAST(date_diff('day', trade_date, (SELECT max(trade_date) FROM snapshot)) AS INTEGER) "
    "AS days_behind FROM snapshot WHERE trade_date < (SELECT max(trade_date) FROM snapshot)"
)
MARKET_RANKING_BY_EXCHANGE_SQL = (
    "WITH" + _CHAIN + """,
markets AS (
  SELECT symbol, CASE WHEN count(DISTINCT market) = 1 THEN max(market) END AS market
  FROM watchlist WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT m.market, r.symbol, r.rank_position,
       CAST(row_number() OVER (PARTITION BY m.market ORDER BY r.rank_position) AS BIGINT) AS market_rank
FROM ranking r LEFT JOIN markets m ON r.symbol = m.symbol"""
)

SILVER_REPORT_SQL = "WITH" + pipeline() + """,
bronze_symbols AS (SELECT DISTINCT symbol FROM price_bars),
feature_symbols AS (SELECT DISTINCT symbol FROM features),
missing AS (SELECT symbol FROM bronze_symbols EXCEPT SELECT symbol FROM feature_symbols),
m AS (
  SELECT count(*) AS rows_processed,
         (SELECT count(DISTINCT symbol) FROM price_bars) AS expected_assets,
         count(DISTINCT symbol) AS assets_processed,
         (SELECT coalesce(list_sort(list(symbol)), []) FROM missing WHERE symbol IS NOT NULL) AS missing_assets,
         count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
         count(*) FILTER (WHERE trade_date IS NULL) AS null_trade_date,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume,
         (SELECT count(*) FROM (SELECT 1 FROM features GROUP BY symbol, trade_date HAVING count(*) > 1))
           AS duplicated_trade_records,
         (SELECT count(*) FROM feature_symbols) AS snapshot_rows,
         min(trade_date) AS min_trade_date, max(trade_date) AS max_trade_date
  FROM features)
SELECT 'silver' AS layer,
       CASE WHEN len(missing_assets) > 0 OR null_symbol > 0 OR null_trade_date > 0 OR null_close > 0
                 OR null_volume > 0 OR duplicated_trade_records > 0 OR snapshot_rows <> assets_processed
            THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       *
FROM m"""

def gold_report_sql(ranking: str, alerts: str) -> str:
    """The gold report's final CTEs and SELECT over two named relations."""
    return f"""
r AS (
  SELECT count(*) AS ranking_rows, count(DISTINCT symbol) AS ranking_assets,
         count(*) FILTER (WHERE symbol IS NULL) AS null_ranking_symbol,
         count(*) FILTER (WHERE trade_date IS NULL) AS null_ranking_trade_date,
         count(*) FILTER (WHERE score_final IS NULL) AS null_ranking_score,
         count(*) FILTER (WHERE rank_position IS NULL) AS null_ranking_position,
         (SELECT count(*) FROM (SELECT 1 FROM {ranking} GROUP BY rank_position HAVING count(*) > 1)) AS duplicated_ranks,
         count(*) FILTER (WHERE rank_position < 1) AS invalid_rank_positions,
         min(trade_date) AS min_trade_date, max(trade_date) AS max_trade_date
  FROM {ranking}),
a AS (
  SELECT count(*) AS alert_rows, (SELECT count(*) FROM (SELECT DISTINCT symbol FROM {alerts})) AS assets_with_alert,
         count(*) FILTER (WHERE symbol IS NULL) AS null_alert_symbol,
         count(*) FILTER (WHERE trade_date IS NULL) AS null_alert_trade_date,
         count(*) FILTER (WHERE alert_type IS NULL) AS null_alert_type,
         count(*) FILTER (WHERE severity IS NULL) AS null_alert_severity,
         count(*) FILTER (WHERE alert_type NOT IN ('HIGH_VOLATILITY', 'STRONG_NEGATIVE_RETURN', 'STRONG_POSITIVE_RETURN'))
           AS invalid_alert_types,
         count(*) FILTER (WHERE severity NOT IN ('LOW', 'MEDIUM', 'HIGH')) AS invalid_severity,
         (SELECT count(*) FROM (SELECT 1 FROM {alerts} GROUP BY symbol, trade_date, alert_type HAVING count(*) > 1))
           AS duplicated_alerts
  FROM {alerts})
SELECT 'gold' AS layer,
       CASE WHEN null_ranking_symbol + null_ranking_trade_date + null_ranking_score + null_ranking_position
                 + duplicated_ranks + invalid_rank_positions + null_alert_symbol + null_alert_trade_date
                 + null_alert_type + null_alert_severity + invalid_alert_types + invalid_severity
                 + duplicated_alerts > 0 THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       ranking_rows, ranking_assets, alert_rows, assets_with_alert, null_ranking_symbol, null_ranking_trade_date,
       null_ranking_score, null_ranking_position, duplicated_ranks, invalid_rank_positions, null_alert_symbol,
       null_alert_trade_date, null_alert_type, null_alert_severity, invalid_alert_types, invalid_severity,
       duplicated_alerts, min_trade_date, max_trade_date
FROM r, a"""


GOLD_REPORT_SQL = (
    "WITH" + pipeline() + ",\nalerts AS (" + alerts_from("snapshot", ALL_TYPES) + ")," + gold_report_sql("ranking", "alerts")
)
