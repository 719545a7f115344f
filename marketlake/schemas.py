"""Declared schemas of the lake's datasets.

Stored datasets are cast to these on write and read back with them, so the
lake never drifts and an empty dataset still has its full schema.
"""

from pyspark.sql import types as T

PARTITION_COLUMN = "ingestion_date"

BRONZE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

# Columns a bronze batch must carry; checked by name, in this order.
BRONZE_REQUIRED = ["date", "close", "volume", "symbol", "ingestion_timestamp"]

BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

FEATURES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("return_1d", T.DoubleType()),
        T.StructField("return_30d", T.DoubleType()),
        T.StructField("sma_7", T.DoubleType()),
        T.StructField("sma_30", T.DoubleType()),
        T.StructField("volatility_7d", T.DoubleType()),
    ]
)

# Stored column order of the gold ranking: return_30d follows volatility_7d.
RANKING = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("return_1d", T.DoubleType()),
        T.StructField("sma_7", T.DoubleType()),
        T.StructField("sma_30", T.DoubleType()),
        T.StructField("volatility_7d", T.DoubleType()),
        T.StructField("return_30d", T.DoubleType()),
        T.StructField("trend_signal", T.IntegerType()),
        T.StructField("score_final", T.DoubleType()),
        T.StructField("rank_position", T.LongType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("volatility_7d", T.DoubleType()),
        T.StructField("return_30d", T.DoubleType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_description", T.StringType()),
        T.StructField("severity", T.StringType()),
    ]
)

# Provider calls that brought no bars.
FAILED_CALLS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error_text", T.StringType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("market", T.StringType()),
    ]
)


def with_partition(schema: T.StructType, name: str = PARTITION_COLUMN) -> T.StructType:
    """The schema plus a trailing date partition column."""
    return T.StructType(list(schema.fields) + [T.StructField(name, T.DateType())])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
