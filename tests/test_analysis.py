"""Analyses against independent DuckDB formulations, and worked examples whose bars are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import analysis as an
from marketlake.operators import features, price_history, quality
from marketlake.operators.bars import resolve_bars
from marketlake.plans import analysis, bronze_quality, inputs, jobs, lake_jobs
from marketlake.plans import analysis_sql as ref
from marketlake.plans.history_sql import RANKING_PER_RUN_SQL
from marketlake.sources import lake as lk
from tests.helpers import bag
from tests.sqlcheck import assert_same_rows

CASES = [
    (analysis.bar_versions, ref.BAR_VERSIONS_SQL),
    (analysis.period_bars, ref.PERIOD_BARS_SQL),
    (analysis.unify_sources, ref.UNIFY_SOURCES_SQL),
    (analysis.alert_episodes, ref.ALERT_EPISODES_SQL),
    (analysis.asset_risk, ref.ASSET_RISK_SQL),
    (analysis.ranking_backtest, ref.RANKING_BACKTEST_SQL),
    (analysis.abnormal_moves, ref.ABNORMAL_MOVES_SQL),
    (analysis.quality_drift, ref.QUALITY_DRIFT_SQL),
    (lake_jobs.failing_symbols, ref.FAILING_SYMBOLS_SQL),
    (lake_jobs.late_run_backfill, RANKING_PER_RUN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(query(spark, folder), folder, sql)


def test_versions_give_back_every_past_state(spark, odd):
    bronze = inputs.bronze(spark, odd)
    versions = analysis.bar_versions(spark, odd).cache()
    dates = sorted(r[0] for r in bronze.select("ingestion_date").distinct().collect())
    for day in dates[:: len(dates) // 3]:
        state = resolve_bars(bronze.where(F.col("ingestion_date") <= F.lit(day))).drop("ingestion_timestamp")
        assert bag(price_history.bars_as_of(versions, F.lit(day))) == bag(state)


def series(spark, closes, symbol="AAAA"):
    rows = [(symbol, dt.date(2026, 1, 1) + dt.timedelta(i), close, 1, dt.datetime(2026, 3, 1)) for i, close in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double, volume bigint, ingestion_timestamp timestamp")


def test_episode_ends_where_the_alert_does_not_fire(spark):
    closes = [10.0] * 3 + [11.0] + [11.0] * 10 + [12.5]
    (first, last) = sorted(an.alert_episodes(features.market_features(series(spark, closes))).collect(), key=lambda r: r["start_date"])
    assert (first["start_date"], first["trading_days"], first["ongoing"]) == (dt.date(2026, 1, 4), 7, False)
    assert (last["start_date"], last["trading_days"], last["ongoing"]) == (dt.date(2026, 1, 15), 1, True)
    assert first["severity"] == "LOW" and first["peak"] == pytest.approx(0.0577, abs=1e-3)


def test_risk_of_short_and_flat_series(spark):
    bars = series(spark, [10.0, 12.0, 9.0], an.BENCHMARK).union(series(spark, [5.0, 5.0, 5.0], "FLAT")).union(series(spark, [1.0, None], "ONE"))
    found = {r["symbol"]: r for r in an.asset_risk(bars).collect()}
    assert found[an.BENCHMARK]["beta"] == pytest.approx(1) and found[an.BENCHMARK]["max_drawdown"] == -0.25
    assert (found["FLAT"]["beta"], found["FLAT"]["correlation"], found["FLAT"]["max_drawdown"]) == (0.0, None, 0.0)
    assert (found["ONE"]["volatility"], found["ONE"]["common_days"], found["ONE"]["beta"]) == (None, 0, None)


def test_quality_reports(spark, odd):
    found = {(r["layer"], r["table_name"]): r for r in bronze_quality.quality_reports(spark, odd).collect()}
    assert [k for k, r in found.items() if r["status"] == "FAILED"] == [("bronze", "legacy_bars")]
    assert found["bronze", "legacy_bars"]["missing_columns"] == ["ingestion_timestamp"]
    assert found["bronze", "price_bars"]["columns"][0] == "date" and "ingestion_date" not in found["bronze", "price_bars"]["columns"]
    for name, columns in quality.REQUIRED.items():
        layer = "silver" if name == "market_features" else "gold"
        assert (found[layer, name]["columns"], found[layer, name]["missing_columns"]) == (columns, [])
        status = (bronze_quality.silver_report if layer == "silver" else bronze_quality.gold_report)(spark, odd).first()["status"]
        assert found[layer, name]["status"] == status


def test_report_of_a_table_without_severity(spark):
    ranked = spark.createDataFrame([], ", ".join(f"{c} string" for c in quality.REQUIRED["asset_ranking"]))
    alerts = spark.createDataFrame([], ", ".join(f"{c} string" for c in quality.REQUIRED["market_alerts"] if c != "severity"))
    report = quality.gold_report(ranked, alerts).select("*", quality.describe_tables({"asset_ranking": ranked, "market_alerts": alerts})).first()
    assert (report["status"], report["ranking_rows"]) == ("FAILED", None)
    assert [t["missing_columns"] for t in report["tables"]] == [[], ["severity"]]


def test_failed_calls_lie_beside_their_batch(spark, scratch):
    """A provider answer and an error made up for the test."""
    lake, started = lk.Lake(scratch), dt.datetime(2026, 1, 9, 23)
    bars = series(spark, [10.0]).withColumnRenamed("trade_date", "date").drop("ingestion_timestamp")
    errors = spark.createDataFrame([("FAIL", "Timeout: " + "x" * 5000)], "symbol string, error string")
    watchlist = spark.createDataFrame([("AAAA", "US"), ("FAIL", "US")], "symbol string, market string")
    for _ in range(2):
        jobs.bronze_job(spark, lake, None, watchlist, started.date(), started, fetch=lambda watch, day: (bars, errors))
    (call,) = lk.read_failed_calls(spark, lake).collect()
    assert (call["symbol"], call["ingestion_date"], len(call["error_text"])) == ("FAIL", started.date(), 5009)


def test_a_jump_that_the_market_does_not_explain_is_abnormal(spark):
    market, own = [100.0], [50.0]
    for k in range(70):
        move = 0.01 * ((k * 7) % 5 - 2)
        market.append(market[-1] * (1 + move))
        own.append(own[-1] * (1 + 2 * move + 0.001 * ((k * 3) % 4 - 1.5) + (0.2 if k == 65 else 0)))
    bars = series(spark, market, an.BENCHMARK).union(series(spark, own))
    (found,) = an.abnormal_moves(bars).collect()
    assert found["trade_date"] == dt.date(2026, 1, 1) + dt.timedelta(66) and found["score"] > 100
    assert an.abnormal_moves(bars.where("trade_date < '2026-03-01'")).count() == 0
    assert an.abnormal_moves(series(spark, own)).count() == 0
