"""Every layer copes with input tables that have their schema but no rows."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from marketlake.plans import bronze_quality, history_queries, lake_jobs, silver_gold, streams, vendor_export
from marketlake.sources.vendor import NoDataFetched
from tests.conftest import data_root


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for path in glob.glob(f"{data_root()}/sf0.001/*.parquet"):
        table = pq.read_table(path)
        pq.write_table(table.slice(0, 0), f"{folder}/{os.path.basename(path)}")
    return str(folder)


QUERIES = [
    (silver_gold, "asset_ranking"), (silver_gold, "market_alerts"), (silver_gold, "top_k_assets"),
    (silver_gold, "stale_snapshots"), (silver_gold, "approx_return_quantiles"),
    (bronze_quality, "bronze_report"), (bronze_quality, "silver_report"), (bronze_quality, "gold_report"),
    (bronze_quality, "run_coverage"), (bronze_quality, "symbol_coverage_gaps"),
    (history_queries, "snapshot_history"), (history_queries, "ranking_per_run"),
    (history_queries, "gold_scope_comparison"), (history_queries, "dedup_bars_upsert"),
    (lake_jobs, "write_gold"), (lake_jobs, "recover_partitions"), (lake_jobs, "silver_build"),
    (streams, "stream_dedup_bars"), (streams, "stream_bronze_report"),
    (vendor_export, "coerce_dates"),
]


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_runs_on_empty_tables(spark, empty, module, name):
    assert getattr(module, name)(spark, empty).count() >= 0


def test_reports_on_empty_batch_are_clean(spark, empty):
    report = bronze_quality.bronze_report(spark, empty).first()
    assert report["rows_ingested"] == 0 and report["duplicated_trade_records"] == 0


def test_fetch_without_data_fails(spark, empty):
    with pytest.raises(NoDataFetched):
        vendor_export.fetch_history(spark, empty)
