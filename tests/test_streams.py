"""Streaming jobs reach the batch results whatever the micro-batching, and survive restarts."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import features, history, quality
from marketlake.operators.bars import resolve_bars
from marketlake.plans import inputs
from marketlake.sources import lake as lk
from marketlake.streaming import bronze as sb
from marketlake.streaming import silver as ss
from tests.helpers import bag


def _stage(table, folder, pieces):
    """Write ``pieces`` (lists of row indices) as price_bars_NNN.parquet files with rising mtimes."""
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(pieces):
        path = f"{folder}/price_bars_{i:03d}.parquet"
        pq.write_table(table.take(idx), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def table(odd):
    return pq.read_table(f"{odd}/price_bars.parquet")


@pytest.fixture()
def shuffled_source(table, tmp_path):
    """The rows in a scrambled order, cut into five files of uneven size."""
    n = table.num_rows
    order = [(i * 7919) % n for i in range(n)]
    cuts = [0, n // 10, n // 3, n // 2, (4 * n) // 5, n]
    folder = str(tmp_path / "source")
    _stage(table, folder, [order[a:b] for a, b in zip(cuts, cuts[1:])])
    return folder


@pytest.fixture()
def runs_source(table, tmp_path):
    """One file per ingestion run, in ascending run order."""
    days = sorted(set(table.column("ingestion_date").to_pylist()))
    folder = str(tmp_path / "runs")
    pieces = [pc.indices_nonzero(pc.equal(table.column("ingestion_date"), d)).to_pylist() for d in days]
    _stage(table, folder, pieces)
    return folder


def _pattern(folder):
    return f"{folder}/price_bars*.parquet"


def test_bronze_landing_is_exact(spark, odd, shuffled_source, tmp_path):
    lake = lk.Lake(str(tmp_path / "lake"))
    stream = sb.read_bronze_stream(spark, _pattern(shuffled_source), max_files_per_trigger=2)
    sb.land_bronze(stream, lake, str(tmp_path / "cp")).awaitTermination()
    assert bag(lk.read_bronze_lake(spark, lake)) == bag(inputs.bronze(spark, odd))


def test_stream_dedup_matches_batch_and_restarts(spark, odd, table, tmp_path):
    folder = str(tmp_path / "src")
    n = table.num_rows
    order = [(i * 104729) % n for i in range(n)]
    _stage(table, folder, [order[: n // 4], order[n // 4: n // 2]])
    log, cp = str(tmp_path / "bars"), str(tmp_path / "cp")
    ss.maintain_bars(sb.read_bronze_stream(spark, _pattern(folder), 1), log, cp, compact_every=1).awaitTermination()
    # More files arrive; the query restarts from its checkpoint.
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate([order[n // 2: (3 * n) // 4], order[(3 * n) // 4:]], start=2):
        path = f"{folder}/price_bars_{i:03d}.parquet"
        pq.write_table(table.take(idx), path)
        os.utime(path, (1_700_000_100 + i, 1_700_000_100 + i))
    ss.maintain_bars(sb.read_bronze_stream(spark, _pattern(folder), 1), log, cp, compact_every=1).awaitTermination()
    assert bag(ss.read_bars(spark, log)) == bag(resolve_bars(inputs.bronze(spark, odd)))


def test_stream_snapshot_matches_batch(spark, odd, shuffled_source, tmp_path):
    root = str(tmp_path)
    stream = sb.read_bronze_stream(spark, _pattern(shuffled_source), max_files_per_trigger=2)
    ss.maintain_snapshot(stream, f"{root}/bars", f"{root}/snap", f"{root}/cp").awaitTermination()
    expected = features.latest_snapshot(features.market_features(resolve_bars(inputs.bronze(spark, odd))))
    assert bag(ss.read_snapshot(spark, f"{root}/snap")) == bag(expected)


def test_stream_alerts_per_run(spark, odd, runs_source, tmp_path):
    root = str(tmp_path)
    stream = sb.read_bronze_stream(spark, _pattern(runs_source), max_files_per_trigger=3)
    ss.maintain_alerts(stream, f"{root}/bars", f"{root}/alerts", f"{root}/cp", compact_every=2).awaitTermination()
    expected = al.raise_alerts(history.snapshot_history(inputs.bronze(spark, odd)), keep=["run_date"])
    assert bag(ss.read_alerts(spark, f"{root}/alerts")) == bag(expected)


def test_stream_reports_per_run(spark, odd, runs_source, tmp_path):
    lake = lk.Lake(str(tmp_path / "lake"))
    watch = inputs.watchlist(spark, odd)
    stream = sb.read_bronze_stream(spark, _pattern(runs_source), max_files_per_trigger=4)
    ss.maintain_bronze_reports(stream, watch, lake, str(tmp_path / "cp")).awaitTermination()
    got = spark.read.json(lake.validation("bronze"))
    bronze = inputs.bronze(spark, odd)
    days = [r[0] for r in bronze.select("ingestion_date").distinct().collect()]
    assert got.count() == len(days)
    for day in days[:3]:
        one = quality.bronze_report(bronze.where(F.col("ingestion_date") == F.lit(day)), watch).first()
        mine = got.where(F.col("ingestion_date") == F.lit(str(day))).first()
        for field in ("rows_ingested", "assets_processed", "null_close", "duplicated_trade_records", "status"):
            assert mine[field] == one[field]
        assert mine["missing_assets"] == one["missing_assets"]
