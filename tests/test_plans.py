"""Physical plans: pruning, exchanges, one-pass alerts, no Python on the data path."""

import re

import pytest

from marketlake.operators import history, quality, ranking
from marketlake.plans import bronze_quality, history_queries, inputs, silver_gold
from marketlake.streaming import silver


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", [
    "dedup_bars", "market_features", "latest_snapshot", "market_alerts", "alert_summary", "sort_features",
    "top_k_assets", "stale_snapshots", "approx_return_quantiles",
])
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(silver_gold, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_bronze_scan_reads_only_needed_columns(spark, sf001):
    df = silver_gold.market_features(spark, sf001)
    verbose = formatted(df)
    assert "ReadSchema: struct<date:date,close:double,volume:bigint,symbol:string,ingestion_timestamp:timestamp>" in verbose


def test_two_exchanges_from_bronze_to_snapshot(spark, sf001):
    # One on (symbol, trade_date) after map-side reduction of repeated
    # versions, one on symbol for the series windows; the snapshot reuses it.
    physical = silver_gold.latest_snapshot(spark, sf001)._jdf.queryExecution().executedPlan()
    exchanges = physical.toString().count("Exchange hashpartitioning")
    assert exchanges == 2


def test_alerts_scan_bronze_once(spark, sf001):
    text = silver_gold.market_alerts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert text.count("Scan parquet") == 1
    assert "Generate" in text


def test_partition_count_does_not_change_results(spark, sf001):
    base = silver_gold.asset_ranking(spark, sf001).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = silver_gold.asset_ranking(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(tuple, base), key=repr) == sorted(map(tuple, again), key=repr)


def test_global_rank_has_no_single_partition_window(spark, sf001):
    snap = silver_gold.latest_snapshot(spark, sf001)
    ranked = ranking.asset_ranking(snap)
    assert "SinglePartition" not in plan(ranked)


def test_reports_use_no_cross_join(spark, sf001):
    for df in (bronze_quality.bronze_report(spark, sf001), bronze_quality.silver_report(spark, sf001)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_snapshot_limits_each_series_before_the_shuffle(spark, sf001):
    text = formatted(silver_gold.latest_snapshot(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_run_replay_shuffles_twice(spark, sf001):
    from marketlake.operators import history
    from marketlake.plans import inputs

    df = history.snapshot_history(inputs.bronze(spark, sf001))
    assert plan(df).count("Exchange hashpartitioning") == 2


def test_run_replay_shuffles_rows_before_it_reduces_them(spark, sf001):
    below = plan(history.visible_tails(inputs.bronze(spark, sf001))).rsplit("partial_max(", 1)[1]
    assert "Exchange hashpartitioning(symbol" in below


def test_each_shuffle_of_the_run_replay_grows_in_number_with_bronze(spark, sf001, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 2000)
    bronze = inputs.bronze(spark, sf001)
    stated = re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", plan(history.visible_tails(bronze)))
    assert len(stated) == 2 and min(map(int, stated)) >= bronze.count() // 2000


def test_the_replay_of_stored_tails_grows_in_number_of_tasks_with_them(spark, sf001, monkeypatch):
    bronze = inputs.bronze(spark, sf001)
    tails = history.run_tails(bronze)
    monkeypatch.setattr(history, "TASK_ROWS", 20)
    expected = -(-tails.count() // 20)
    assert expected > spark.sparkContext.defaultParallelism
    replayed = plan(history.snapshots_of_tails(tails, history.run_dates(bronze)))
    # The plan's first shuffle is the one nearest to its result.
    assert re.search(r"Exchange hashpartitioning\((.*?)#\d+, (\d+)\)", replayed).groups() == ("symbol", str(expected))


@pytest.mark.parametrize("name", ["ranking_per_run", "ranking_all_runs"])
def test_rankings_of_every_run_replay_the_runs_once(spark, sf001, monkeypatch, name):
    taken = []
    monkeypatch.setattr(ranking, "asset_ranking", lambda rows, within=None: taken.append(rows) or rows)
    getattr(history_queries, name)(spark, sf001)
    assert "Window" not in plan(taken[0])


def test_bronze_reports_shuffle_rows_before_they_group_them(spark, sf001):
    bronze = inputs.bronze(spark, sf001)
    reports = quality.bronze_reports_by_run(bronze, inputs.watchlist(spark, sf001), history.run_dates(bronze))
    below = plan(reports).split("keys=[ingestion_date#", 1)[1]
    assert "REPARTITION_BY_COL" in below


def test_streamed_bars_are_shuffled_before_they_are_reduced(spark, sf001):
    below = plan(silver.best_bar_updates_batch(inputs.bronze(spark, sf001))).rsplit("partial_max(", 1)[1]
    assert "Exchange hashpartitioning(symbol" in below
