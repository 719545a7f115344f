"""Lake jobs, run replays and streams against independent DuckDB formulations."""

import pytest

from marketlake.plans import (
    bronze_quality_sql,
    history_queries,
    history_sql,
    lake_jobs,
    lake_jobs_sql,
    silver_gold_sql,
    streams,
)
from tests.sqlcheck import assert_same_rows

CASES = [
    (lake_jobs, "write_bronze", lake_jobs_sql.WRITE_BRONZE_SQL),
    (lake_jobs, "write_silver", lake_jobs_sql.WRITE_SILVER_SQL),
    (lake_jobs, "write_gold", lake_jobs_sql.WRITE_GOLD_SQL),
    (lake_jobs, "write_report", bronze_quality_sql.WRITE_REPORT_SQL),
    (lake_jobs, "silver_build", lake_jobs_sql.SILVER_BUILD_SQL),
    (lake_jobs, "gold_build", lake_jobs_sql.GOLD_BUILD_SQL),
    (lake_jobs, "bronze_ingest", lake_jobs_sql.BRONZE_INGEST_SQL),
    (lake_jobs, "legacy_bars_import", lake_jobs_sql.LEGACY_BARS_IMPORT_SQL),
    (lake_jobs, "lake_refresh", lake_jobs_sql.LAKE_REFRESH_SQL),
    (history_queries, "snapshot_history", history_sql.SNAPSHOT_HISTORY_SQL),
    (history_queries, "ranking_per_run", history_sql.RANKING_PER_RUN_SQL),
    (history_queries, "ranking_all_runs", history_sql.RANKING_ALL_RUNS_SQL),
    (history_queries, "alerts_all_runs", history_sql.ALERTS_ALL_RUNS_SQL),
    (history_queries, "gold_report_all_runs", history_sql.GOLD_REPORT_ALL_RUNS_SQL),
    (history_queries, "gold_scope_comparison", history_sql.GOLD_SCOPE_COMPARISON_SQL),
    (history_queries, "dedup_bars_upsert", silver_gold_sql.DEDUP_BARS_SQL),
    (streams, "stream_bronze_ingest", lake_jobs_sql.STREAM_BRONZE_INGEST_SQL),
    (streams, "stream_dedup_bars", silver_gold_sql.DEDUP_BARS_SQL),
    (streams, "stream_latest_snapshot", silver_gold_sql.LATEST_SNAPSHOT_SQL),
    (streams, "stream_market_alerts", history_sql.STREAM_MARKET_ALERTS_SQL),
    (streams, "stream_bronze_report", bronze_quality_sql.BRONZE_REPORTS_BY_RUN_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, module, name, sql):
    position = "rank_position" if name == "ranking_all_runs" else None
    tied_on = ["score_final", "return_30d", "volatility_7d", "symbol", "trade_date"]
    assert_same_rows(getattr(module, name)(spark, sf001), sf001, sql, position=position, tied_on=tied_on)
