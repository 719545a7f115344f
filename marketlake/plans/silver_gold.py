"""Silver and gold computations over the input tables of a folder.

Each function takes ``(spark, folder)``, reads what it needs and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import bars, features, quality, ranking
from marketlake.plans import inputs


def project_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.project_bars(inputs.bronze(spark, folder))


def dedup_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bars.resolve_bars(inputs.bronze(spark, folder))


def market_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.market_features(dedup_bars(spark, folder))


def _feature_column(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return market_features(spark, folder).select("symbol", "trade_date", column)


def return_1d(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_column(spark, folder, "return_1d")


def return_30d(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_column(spark, folder, "return_30d")


def sma_7(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_column(spark, folder, "sma_7")


def sma_30(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_column(spark, folder, "sma_30")


def volatility_7d(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_column(spark, folder, "volatility_7d")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's latest feature row, from the 31 newest resolved bars per symbol."""
    return features.snapshot_from_bars(dedup_bars(spark, folder))


def sort_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.sort_features(market_features(spark, folder))


def trend_signal(spark: SparkSession, folder: str) -> DataFrame:
    snap = latest_snapshot(spark, folder)
    return snap.select("symbol", "trade_date", "sma_7", "sma_30", ranking.trend_signal().alias("trend_signal"))


def score_final(spark: SparkSession, folder: str) -> DataFrame:
    scored = ranking.with_scores(latest_snapshot(spark, folder))
    return scored.select("symbol", "trade_date", "return_30d", "volatility_7d", "trend_signal", "score_final")


def asset_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.asset_ranking(latest_snapshot(spark, folder))


def rank_position(spark: SparkSession, folder: str) -> DataFrame:
    return asset_ranking(spark, folder).select("symbol", "trade_date", "score_final", "rank_position")


def top_k_assets(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ranking.top_k_assets(latest_snapshot(spark, folder), k)


def market_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return al.raise_alerts(latest_snapshot(spark, folder))


def alert_high_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return al.raise_alerts(market_features(spark, folder), al.rule("HIGH_VOLATILITY"))


def alert_negative_return(spark: SparkSession, folder: str) -> DataFrame:
    return al.raise_alerts(market_features(spark, folder), al.rule("STRONG_NEGATIVE_RETURN"))


def alert_positive_return(spark: SparkSession, folder: str) -> DataFrame:
    return al.raise_alerts(market_features(spark, folder), al.rule("STRONG_POSITIVE_RETURN"))


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    return al.alert_summary(market_alerts(spark, folder))


def preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Any ``rows`` current alerts, for a quick look."""
    return market_alerts(spark, folder).limit(rows)


def market_ranking_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.ranking_by_market(asset_ranking(spark, folder), inputs.watchlist(spark, folder))


def stale_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows older than the newest trading day of the snapshot."""
    snap = latest_snapshot(spark, folder).select("symbol", "trade_date")
    # The newest day is a scalar subquery: evaluated once, then a constant.
    newest = snap.agg(F.max("trade_date")).scalar()
    behind = snap.where(F.col("trade_date") < newest)
    return behind.select("symbol", "trade_date", F.datediff(newest, F.col("trade_date")).cast("int").alias("days_behind"))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.domain_violations(market_alerts(spark, folder))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.range_violations(asset_ranking(spark, folder))


def snapshot_count(spark: SparkSession, folder: str) -> DataFrame:
    # The feature history has exactly the symbols of the resolved bars.
    return quality.snapshot_count(dedup_bars(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from marketlake.operators.distribution import return_quantiles

    return return_quantiles(market_features(spark, folder))
