"""Run-history queries over a folder of tables: replayed snapshots, and the
rankings, alerts and report computed over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import alerts as al
from marketlake.operators import history, quality, ranking
from marketlake.plans import inputs
from marketlake.plans.replay import merge_runs, replay_silver
from marketlake.session import cut_lineage, work_folder
from marketlake.sources import lake as lk


def snapshot_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_history(inputs.bronze(spark, folder))


def ranking_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every replayed snapshot of every run ranked together (run_date dropped)."""
    # Stored first, as in ranking_per_run.
    rows = cut_lineage(snapshot_history_rows(spark, folder).drop("run_date"))
    return ranking.asset_ranking(rows)


def ranking_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's replayed snapshot ranked on its own."""
    # Stored first: ranking samples its rows before it sorts them, and would replay the runs twice.
    return ranking.asset_ranking(cut_lineage(snapshot_history_rows(spark, folder)), within=["run_date"])


def alerts_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The alert rules applied to every replayed snapshot of every run."""
    return al.raise_alerts(snapshot_history_rows(spark, folder).drop("run_date"))


def gold_report_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    # Ranking and alerts both derive from the replayed snapshots: compute them once.
    bronze = inputs.bronze(spark, folder)
    rows = cut_lineage(history.snapshot_history(bronze).drop("run_date"))
    report = quality.gold_report(ranking.asset_ranking(rows), al.raise_alerts(rows))
    return lk.stored_report(report, lk.Lake(work_folder(spark, "gold-report")), "gold", inputs.latest_run_date(bronze))


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Silver replayed run by run into a fresh lake; every run's snapshot read back."""
    return replay_silver(spark, inputs.bronze(spark, folder), lk.Lake(work_folder(spark, "snapshot-history")))


def dedup_bars_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze runs merged one at a time into a stored bar table; the final table."""
    return merge_runs(spark, inputs.bronze(spark, folder), work_folder(spark, "dedup-upsert"))


def gold_scope_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: gold over the latest snapshot versus over every stored snapshot."""
    # The comparison reads the snapshots three times.
    return history.gold_scope_comparison(cut_lineage(snapshot_history_rows(spark, folder)))
