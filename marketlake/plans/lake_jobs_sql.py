"""Independent DuckDB SQL for what the lake jobs write and read back."""

from marketlake.plans.silver_gold_sql import ALL_TYPES, alerts_from, pipeline
from marketlake.plans.vendor_export_sql import FETCH_HISTORY_SQL, LEGACY_ROWS

_BRONZE = """SELECT date, open, high, low, CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
       adj_close, volume, symbol, ingestion_timestamp, ingestion_date FROM price_bars"""
_LATEST = "(SELECT max(ingestion_date) FROM price_bars)"

WRITE_BRONZE_SQL = _BRONZE

WRITE_SILVER_SQL = "WITH" + pipeline() + f"\nSELECT *, {_LATEST} AS ingestion_date FROM snapshot"

WRITE_GOLD_SQL = "WITH" + pipeline() + f"\nSELECT *, {_LATEST} AS ingestion_date FROM ranking"

SILVER_BUILD_SQL = "WITH" + pipeline() + "\nSELECT * FROM snapshot"

GOLD_BUILD_SQL = "WITH" + pipeline() + "\nSELECT * FROM ranking"

BRONZE_INGEST_SQL = (
    "SELECT *, TIMESTAMPTZ '2026-03-13 23:00:00+00' AS ingestion_timestamp FROM (" + FETCH_HISTORY_SQL + ")"
)

LEGACY_BARS_IMPORT_SQL = (
    "WITH " + LEGACY_ROWS + "\nSELECT *, CAST(NULL AS TIMESTAMPTZ) AS ingestion_timestamp FROM legacy WHERE date IS NOT NULL"
)

LAKE_REFRESH_SQL = (
    "WITH batch AS (" + BRONZE_INGEST_SQL + "),\n"
    "everything AS (SELECT date, open, high, low, close, adj_close, volume, symbol, ingestion_timestamp FROM price_bars "
    "UNION ALL SELECT date, open, high, low, close, adj_close, volume, symbol, ingestion_timestamp FROM batch),"
    + pipeline("everything")
    + "\nSELECT * FROM ranking"
)

STREAM_BRONZE_INGEST_SQL = _BRONZE

MARKET_ALERTS_FROM_SNAPSHOT_SQL = "WITH" + pipeline() + "\n" + alerts_from("snapshot", ALL_TYPES)
