"""Reruns, late runs and stopped runs: what the lake holds afterwards. All bars here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import features, ranking
from marketlake.operators.bars import resolve_bars
from marketlake.plans import inputs, jobs, lake_jobs, replay
from marketlake.schemas import BRONZE
from marketlake.sources import catalog, versions
from marketlake.sources import lake as lk
from tests.helpers import bag

BARS = "symbol string, date date, close double, volume bigint, ingestion_timestamp timestamp, ingestion_date date"
EXPORT = "date string, open double, high double, low double, close double, adj_close double, volume double, symbol string"


def run_rows(spark, day, closes, hour=23, symbol="AAAA"):
    """One run's bars: the closes of the days up to ``day`` of January."""
    started = dt.datetime(2026, 1, day, hour)
    rows = [(symbol, dt.date(2026, 1, day - i), close, 10, started, started.date()) for i, close in enumerate(reversed(closes))]
    return spark.createDataFrame(rows, BARS)


def snapshot(bronze, upto):
    return features.snapshot_from_bars(resolve_bars(bronze.where(F.col("ingestion_date") <= F.lit(dt.date(2026, 1, upto)))))


def test_merge_takes_in_late_and_second_runs(spark, scratch):
    bronze = run_rows(spark, 9, [1.0, 2.0]).union(run_rows(spark, 16, [3.0, 4.0]))
    replay.merge_runs(spark, bronze, scratch)
    bronze = bronze.union(run_rows(spark, 16, [5.0], hour=23, symbol="BBBB")).union(run_rows(spark, 12, [6.0, 7.0]))
    assert bag(replay.merge_runs(spark, bronze, scratch, compact_every=1)) == bag(resolve_bars(bronze))
    corrected = bronze.where("ingestion_date <> date'2026-01-09'").union(run_rows(spark, 9, [0.5]))
    assert bag(replay.merge_runs(spark, corrected, scratch)) == bag(resolve_bars(corrected))
    before = len(versions.parts(spark, f"{scratch}/runs"))
    replay.merge_runs(spark, corrected, scratch)
    assert len(versions.parts(spark, f"{scratch}/runs")) == before


def test_late_run_renews_later_snapshots_only(spark, scratch):
    lake = lk.Lake(scratch)
    runs = {d: run_rows(spark, d, [float(d), 2.0 * d, 10.0]) for d in (9, 16, 23)}
    lk.land_run(runs[9], lake, dt.date(2026, 1, 9), "run")
    lk.land_run(runs[23], lake, dt.date(2026, 1, 23), "run")
    assert replay.refresh_history(spark, lake) == [dt.date(2026, 1, 9), dt.date(2026, 1, 23)]
    for _ in range(2):
        lk.land_run(runs[16], lake, dt.date(2026, 1, 16), "run")
        assert replay.refresh_history(spark, lake) == [dt.date(2026, 1, 16), dt.date(2026, 1, 23)]
    assert replay.refresh_history(spark, lake) == []
    bronze = lk.read_bronze_lake(spark, lake)
    assert bronze.count() == 9
    stored = lk.read_ranking_lake(spark, lake)
    for d in runs:
        expected = ranking.asset_ranking(snapshot(bronze, d))
        assert bag(stored.where(F.col("ingestion_date") == F.lit(dt.date(2026, 1, d))).drop("ingestion_date")) == bag(expected)


def test_a_late_run_alone_is_read_from_bronze(spark, scratch):
    lake = lk.Lake(scratch)
    for days in ((9, 23), (16,), (9,)):
        for d in days:
            lk.land_run(run_rows(spark, d, [float(d), 2.0 * d]), lake, dt.date(2026, 1, d), "run")
        replay.refresh_history(spark, lake)
    assert [p.date.day for p in versions.parts(spark, lake.run_tails)] == [9, 23, 16, 9]


def test_which_run_is_late_does_not_matter(spark, odd):
    dates = [r[0] for r in inputs.bronze(spark, odd).select("ingestion_date").distinct().orderBy("ingestion_date").collect()]
    first, last = (bag(lake_jobs.late_run_backfill(spark, odd, late)) for late in (dates[0], dates[-1]))
    assert first == last and len({r[0] for r in first}) == len(dates)


def test_rows_landed_earlier_stay_readable(spark, scratch):
    """A run lands beside bulk appends; its own partial try among them gives way."""
    lake = lk.Lake(scratch)
    started = dt.datetime(2026, 1, 9, 23)
    lk.append_partition(run_rows(spark, 9, [1.0]).union(run_rows(spark, 9, [8.0], hour=12)), lake.bronze, BRONZE)
    no_time = run_rows(spark, 9, [9.0]).withColumn("ingestion_timestamp", F.lit(None).cast("timestamp"))
    lk.append_partition(no_time, lake.bronze, BRONZE)
    for closes in ([1.0, 2.0], [1.0, 3.0]):
        lk.land_run(run_rows(spark, 9, closes), lake, started.date(), lk.run_name(started))
    assert sorted(r["close"] for r in lk.read_bronze_lake(spark, lake).collect()) == [1.0, 3.0, 8.0, 9.0]


def test_an_unfinished_write_is_not_seen(spark, scratch):
    lake = lk.Lake(scratch)
    lk.land_run(run_rows(spark, 9, [1.0]), lake, dt.date(2026, 1, 9), "run")
    stopped = f"{lake.runs}/version={versions.new_version()}"
    run_rows(spark, 9, [2.0]).drop("ingestion_date").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{stopped}/ingestion_date=2026-01-09/state=run"
    )
    assert [r["close"] for r in lk.read_bronze_lake(spark, lake).collect()] == [1.0]


@pytest.fixture()
def export(spark):
    def rows(close):
        return spark.createDataFrame([("2026-01-08", 1.0, 1.0, 1.0, close, 1.0, 5.0, s) for s in ("AAAA", "BBBB")], EXPORT)

    return rows


def test_rerun_takes_corrected_bars(spark, export, scratch):
    lake, watchlist = lk.Lake(scratch), spark.createDataFrame([("AAAA", "US"), ("BBBB", "US")], "symbol string, market string")
    started = dt.datetime(2026, 1, 9, 23)
    for close in (10.0, 9.0):
        jobs.bronze_job(spark, lake, export(close), watchlist, started.date(), started)
    assert [r["close"] for r in lk.read_bronze_lake(spark, lake).collect()] == [9.0, 9.0]


def test_finishing_a_stopped_run_twice_adds_nothing(spark, export, scratch):
    lake, started = lk.Lake(scratch), dt.datetime(2026, 1, 9, 23)
    lk.append_partition(run_rows(spark, 9, [10.0]), lake.bronze, BRONZE)
    owed = spark.createDataFrame([("BBBB",), (None,)], "symbol string")
    for _ in range(2):
        assert jobs.finish_stopped_run(spark, lake, export(9.0), owed, started, started.date()).count() == 1
    assert sorted(r["symbol"] for r in lk.read_bronze_lake(spark, lake).collect()) == ["AAAA", "BBBB"]


def test_catalog_shows_the_newest_try(spark, scratch):
    lake, database = lk.Lake(scratch), "gold_rerun_test"
    started = dt.datetime(2026, 1, 20, 23)
    catalog.register_gold_tables(spark, lake, database)
    for closes, alerts in (([8.0, 10.0] * 5, 1), ([9.0] * 10, 0), ([8.0, 11.0] * 5, 1)):
        jobs.gold_job(spark, lake, started, snapshot=features.snapshot_from_bars(resolve_bars(run_rows(spark, 20, closes))))
        catalog.recover_partitions(spark, database)
        assert [r["close"] for r in spark.table(f"{database}.asset_ranking").collect()] == closes[-1:]
        assert spark.table(f"{database}.market_alerts").count() == lk.read_alerts_lake(spark, lake).count() == alerts


def test_silver_renews_changed_symbols_only(spark, scratch):
    """A daily, a late and a corrected run; each time silver equals a rebuild from all of bronze."""
    lake = lk.Lake(scratch)
    late = run_rows(spark, 12, [5.0, 6.0], symbol="BBBB")
    steps = [
        (9, "run", run_rows(spark, 9, [1.0, 2.0]).union(run_rows(spark, 9, [3.0], symbol=None)).union(run_rows(spark, 9, [4.0, 4.5], symbol="CCCC"))),
        (16, "run", run_rows(spark, 16, [7.0], symbol="AAAA")),
        (12, "run", late),
        (9, "run", run_rows(spark, 9, [1.5, 2.5])),
        (23, "run", run_rows(spark, 23, [8.0], symbol=None)),
    ]
    for day, name, rows in steps:
        lk.land_run(rows, lake, dt.date(2026, 1, day), name)
        stored = jobs.silver_job(spark, lake, dt.datetime(2026, 1, 25, 23))
        assert bag(stored) == bag(features.snapshot_from_bars(resolve_bars(lk.read_bronze_lake(spark, lake))))
    kept, changed = replay.unchanged_rows(spark, lake, f"{scratch}/silver/bars")
    assert changed.count() == 0 and bag(kept) == bag(stored)
