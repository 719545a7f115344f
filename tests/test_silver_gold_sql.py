"""Silver and gold queries against independent DuckDB formulations."""

import pytest

from marketlake.plans import silver_gold
from marketlake.plans import silver_gold_sql as ref
from tests.sqlcheck import assert_same_rows

CASES = [
    ("project_bars", ref.PROJECT_BARS_SQL),
    ("dedup_bars", ref.DEDUP_BARS_SQL),
    ("market_features", ref.MARKET_FEATURES_SQL),
    ("return_1d", ref.RETURN_1D_SQL),
    ("return_30d", ref.RETURN_30D_SQL),
    ("sma_7", ref.SMA_7_SQL),
    ("sma_30", ref.SMA_30_SQL),
    ("volatility_7d", ref.VOLATILITY_7D_SQL),
    ("latest_snapshot", ref.LATEST_SNAPSHOT_SQL),
    ("trend_signal", ref.TREND_SIGNAL_SQL),
    ("score_final", ref.SCORE_FINAL_SQL),
    ("asset_ranking", ref.ASSET_RANKING_SQL),
    ("rank_position", ref.RANK_POSITION_SQL),
    ("top_k_assets", ref.TOP_K_ASSETS_SQL),
    ("market_alerts", ref.MARKET_ALERTS_SQL),
    ("alert_high_volatility", ref.ALERT_HIGH_VOLATILITY_SQL),
    ("alert_negative_return", ref.ALERT_NEGATIVE_RETURN_SQL),
    ("alert_positive_return", ref.ALERT_POSITIVE_RETURN_SQL),
    ("alert_summary", ref.ALERT_SUMMARY_SQL),
    ("domain_violations", ref.DOMAIN_VIOLATIONS_SQL),
    ("range_violations", ref.RANGE_VIOLATIONS_SQL),
    ("snapshot_count", ref.SNAPSHOT_COUNT_SQL),
    ("stale_snapshots", ref.STALE_SNAPSHOTS_SQL),
    ("market_ranking_by_exchange", ref.MARKET_RANKING_BY_EXCHANGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, tables, name, sql):
    folder = request.getfixturevalue(tables)
    df = getattr(silver_gold, name)(spark, folder)
    assert_same_rows(df, folder, sql)


def test_sort_features_order(spark, sf001):
    df = silver_gold.sort_features(spark, sf001)
    assert_same_rows(df, sf001, ref.SORT_FEATURES_SQL, ordered=True)
