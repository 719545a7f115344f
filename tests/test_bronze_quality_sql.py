"""Bronze metrics, reports, run-log views and vendor queries against DuckDB formulations."""

import pytest

from marketlake.plans import bronze_quality, silver_gold_sql, vendor_export
from marketlake.plans import bronze_quality_sql as bq
from marketlake.plans import vendor_export_sql as vx
from tests.sqlcheck import assert_same_rows

CASES = [
    (bronze_quality, "row_count", bq.ROW_COUNT_SQL),
    (bronze_quality, "distinct_count", bq.DISTINCT_COUNT_SQL),
    (bronze_quality, "distinct_symbols", bq.DISTINCT_SYMBOLS_SQL),
    (bronze_quality, "null_counts", bq.NULL_COUNTS_SQL),
    (bronze_quality, "duplicate_rows", bq.DUPLICATE_ROWS_SQL),
    (bronze_quality, "duplicate_keys", bq.DUPLICATE_KEYS_SQL),
    (bronze_quality, "date_range", bq.DATE_RANGE_SQL),
    (bronze_quality, "missing_assets", bq.MISSING_ASSETS_SQL),
    (bronze_quality, "bronze_report", bq.BRONZE_REPORT_SQL),
    (bronze_quality, "partition_inventory", bq.PARTITION_INVENTORY_SQL),
    (bronze_quality, "bar_revisions", bq.BAR_REVISIONS_SQL),
    (bronze_quality, "catch_up_runs", bq.CATCH_UP_RUNS_SQL),
    (bronze_quality, "fetch_error_summary", bq.FETCH_ERROR_SUMMARY_SQL),
    (bronze_quality, "run_coverage", bq.RUN_COVERAGE_SQL),
    (bronze_quality, "restart_stopped_run", bq.RESTART_STOPPED_RUN_SQL),
    (bronze_quality, "bar_anomalies", bq.BAR_ANOMALIES_SQL),
    (bronze_quality, "symbol_coverage_gaps", bq.SYMBOL_COVERAGE_GAPS_SQL),
    (bronze_quality, "silver_report", silver_gold_sql.SILVER_REPORT_SQL),
    (bronze_quality, "gold_report", silver_gold_sql.GOLD_REPORT_SQL),
    (vendor_export, "coerce_dates", vx.COERCE_DATES_SQL),
    (vendor_export, "fetch_history", vx.FETCH_HISTORY_SQL),
    (vendor_export, "scan_bronze", vx.SCAN_BRONZE_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, tables, module, name, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(module, name)(spark, folder), folder, sql)


def test_approx_distinct_within_bound(spark, odd):
    exact = bronze_quality.distinct_count(spark, odd).first()["assets"]
    approx = bronze_quality.approx_distinct_symbols(spark, odd).first()["approx_assets"]
    assert abs(approx - exact) <= 0.05 * exact


def test_describe_and_required_columns(spark, odd):
    described = [tuple(r) for r in vendor_export.describe_schema(spark, odd).collect()]
    assert described[0] == (1, "date", "date")
    assert ("volume", "bigint") in [(r[1], r[2]) for r in described]
    assert ("ingestion_timestamp", "timestamp") in [(r[1], r[2]) for r in described]
    assert [tuple(r) for r in vendor_export.required_columns(spark, odd).collect()] == [(5, "ingestion_timestamp")]
    mapping = vendor_export.normalize_columns(spark, odd).collect()
    assert [r["column_name"] for r in mapping] == [r["source_name"].strip().lower().replace(" ", "_") for r in mapping]
