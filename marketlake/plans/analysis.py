"""Analyses over the input tables of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import analysis, price_history, runs
from marketlake.plans import history_queries, inputs, silver_gold
from marketlake.sources import vendor


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    return price_history.bar_versions(inputs.bronze(spark, folder))


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    return price_history.period_bars(inputs.bronze(spark, folder))


def unify_sources(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = vendor.split_by_date_validity(inputs.legacy(spark, folder))
    return price_history.unify_sources(inputs.bronze(spark, folder), accepted)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.alert_episodes(silver_gold.market_features(spark, folder))


def asset_risk(spark: SparkSession, folder: str, benchmark: str = analysis.BENCHMARK) -> DataFrame:
    return analysis.asset_risk(silver_gold.dedup_bars(spark, folder), benchmark)


def ranking_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.ranking_backtest(history_queries.ranking_per_run(spark, folder))


def abnormal_moves(spark: SparkSession, folder: str, benchmark: str = analysis.BENCHMARK) -> DataFrame:
    return analysis.abnormal_moves(silver_gold.dedup_bars(spark, folder), benchmark)


def quality_drift(spark: SparkSession, folder: str) -> DataFrame:
    return runs.quality_drift(inputs.bronze(spark, folder))
