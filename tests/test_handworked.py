"""Small hand-worked inputs with known answers: resolution, features, ranking, alerts.

All symbols, prices and volumes here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions import parse_date_text, percent_text
from marketlake.operators import alerts as al
from marketlake.operators import features, quality, ranking
from marketlake.operators.bars import dedup_bars, project_bars

T1 = dt.datetime(2026, 1, 1, 23)
T2 = dt.datetime(2026, 1, 2, 23)
T3 = dt.datetime(2026, 1, 3, 23)
D5, D6, D7 = dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 7)

BRONZE_DDL = "symbol string, date date, close double, volume bigint, ingestion_timestamp timestamp"


@pytest.fixture()
def versions(spark):
    rows = [
        ("A", D5, 10.0, 100, T1),
        ("A", D5, 11.0, 110, T2),
        ("A", D6, 12.0, 120, T1),
        ("A", D6, None, 130, T2),
        ("A", D6, 13.0, None, T3),
        ("A", D7, 14.0, None, T1),
        ("A", D7, None, 140, T2),
        ("B", D5, 20.0, 200, None),
        ("B", D5, 21.0, 210, T1),
    ]
    return spark.createDataFrame(rows, BRONZE_DDL)


def test_dedup_picks_whole_winning_rows(versions):
    got = {(r.symbol, r.trade_date): (r.close, r.volume, r.ingestion_timestamp)
           for r in dedup_bars(project_bars(versions)).collect()}
    assert got == {
        ("A", D5): (11.0, 110, T2),
        ("A", D6): (12.0, 120, T1),
        ("A", D7): (None, 140, T2),
        ("B", D5): (21.0, 210, T1),
    }


def test_dedup_is_idempotent_and_order_free(versions):
    once = dedup_bars(project_bars(versions))
    twice = dedup_bars(once)
    shuffled = dedup_bars(project_bars(versions.unionByName(versions).repartition(3)))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)


def test_duplicate_counts(versions):
    bronze = versions
    assert quality.duplicate_rows(bronze, ["symbol", "date"]).first()[0] == 5
    assert quality.duplicate_keys(bronze, ["symbol", "date"]).first()[0] == 4


def test_bronze_report_warns_on_missing_symbol(spark, versions):
    watch = spark.createDataFrame([("A",), ("B",), ("C",)], "symbol string")
    report = quality.bronze_report(versions, watch).first()
    assert report["missing_assets"] == ["C"]
    assert report["status"] == "WARNING"
    assert (report["null_close"], report["null_volume"], report["duplicated_trade_records"]) == (2, 2, 5)


def _bars(spark, closes, symbol="X", start=dt.date(2026, 1, 1), gap_days=1):
    rows = [(symbol, start + dt.timedelta(days=i * gap_days), c, 1, T1) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double, volume bigint, ingestion_timestamp timestamp")


def test_features_small_series(spark):
    feats = features.market_features(_bars(spark, [100.0, 110.0, 99.0, None, 109.0], gap_days=3))
    rows = feats.orderBy("trade_date").collect()
    assert [r.return_1d for r in rows][:3] == [None, pytest.approx(0.1), pytest.approx(-0.1)]
    assert rows[3].return_1d is None and rows[4].return_1d is None
    assert [r.sma_7 for r in rows] == [pytest.approx(x) for x in (100, 105, 103, 103, 104.5)]
    assert rows[0].volatility_7d is None and rows[1].volatility_7d is None
    assert rows[2].volatility_7d == pytest.approx(0.141421, abs=1e-6)
    assert rows[4].volatility_7d == pytest.approx(0.141421, abs=1e-6)


def test_ramp_snapshot(spark):
    snap = features.latest_snapshot(features.market_features(_bars(spark, [100.0 + i for i in range(31)]))).first()
    assert snap.return_30d == pytest.approx(0.3)
    assert snap.sma_7 == pytest.approx(127)
    assert snap.sma_30 == pytest.approx(115.5)
    assert snap.return_1d == pytest.approx(0.007752, abs=1e-6)
    assert snap.volatility_7d == pytest.approx(0.000136, abs=1e-6)
    first30 = features.market_features(_bars(spark, [100.0 + i for i in range(31)])).orderBy("trade_date").collect()[:30]
    assert all(r.return_30d is None for r in first30)


def test_zero_close_gives_null_return(spark):
    rows = features.market_features(_bars(spark, [0.0, 5.0])).orderBy("trade_date").collect()
    assert rows[1].return_1d is None


def test_tail_snapshot_equals_full_history(spark):
    closes = [100.0 + ((i * 37) % 11) - 5 for i in range(80)]
    bars = _bars(spark, closes).unionByName(_bars(spark, [None, 3.0, 4.0], symbol=None))
    full = features.latest_snapshot(features.market_features(bars))
    tail = features.snapshot_from_bars(bars)
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, tail.collect()), key=repr)


def test_ranking_order_and_ties(spark):
    rows = [
        ("H", 0.25, 0.125, 11.0, 10.0), ("G", 0.5, 0.0, 10.0, 10.0), ("F", 0.25, 0.25, 9.0, 10.0),
        ("E", 0.0, 0.0, 9.0, 10.0), ("D", 0.0, None, 9.0, 10.0), ("B", None, None, None, None),
        ("C", None, None, None, None), ("A", -0.25, 0.125, 9.0, 10.0),
    ]
    snap = spark.createDataFrame(rows, "symbol string, return_30d double, volatility_7d double, sma_7 double, sma_30 double")
    snap = snap.select("symbol", F.lit(D5).alias("trade_date"), F.lit(1.0).alias("close"), F.lit(1).cast("bigint").alias("volume"),
                       F.lit(0.0).alias("return_1d"), "return_30d", "sma_7", "sma_30", "volatility_7d")
    ranked = {r.symbol: (r.trend_signal, r.score_final, r.rank_position) for r in ranking.asset_ranking(snap).collect()}
    assert [s for s, _ in sorted(ranked.items(), key=lambda kv: kv[1][2])] == ["H", "G", "F", "E", "D", "B", "C", "A"]
    assert ranked["H"][:2] == (1, pytest.approx(1.125))
    assert ranked["G"][0] == 0
    top = ranking.top_k_assets(snap, 3).orderBy("rank_position").collect()
    assert [r.symbol for r in top] == ["H", "G", "F"]


def test_equal_averages_of_constant_price(spark):
    feats = features.market_features(_bars(spark, [100.1] * 40))
    trends = feats.select(ranking.trend_signal().alias("t")).distinct().collect()
    assert [r.t for r in trends] == [0]


ALERT_CASES = [
    (0.03, 0.10, []),
    (None, -0.10, []),
    (0.07, 0.0, [("HIGH_VOLATILITY", "LOW")]),
    (0.10, 0.0, [("HIGH_VOLATILITY", "MEDIUM")]),
    (0.11, 0.20, [("HIGH_VOLATILITY", "HIGH"), ("STRONG_POSITIVE_RETURN", "HIGH")]),
    (0.01, 0.15, [("STRONG_POSITIVE_RETURN", "MEDIUM")]),
    (0.01, -0.15, [("STRONG_NEGATIVE_RETURN", "MEDIUM")]),
    (0.01, -0.20, [("STRONG_NEGATIVE_RETURN", "HIGH")]),
    (0.05, None, [("HIGH_VOLATILITY", "LOW")]),
    (0.05, -0.00001, [("HIGH_VOLATILITY", "LOW")]),
]


def test_alert_bands_and_texts(spark):
    rows = [(f"S{i}", D5, v, r) for i, (v, r, _) in enumerate(ALERT_CASES)]
    snap = spark.createDataFrame(rows, "symbol string, trade_date date, volatility_7d double, return_30d double")
    got = {}
    for a in al.raise_alerts(snap).collect():
        got.setdefault(a.symbol, []).append((a.alert_type, a.severity, a.alert_description))
    for i, (_, _, expected) in enumerate(ALERT_CASES):
        assert sorted((t, s) for t, s, _ in got.get(f"S{i}", [])) == sorted(expected)
    assert got["S7"][0][2] == "Retorno de 30 dias de -20.0%, indicando queda relevante"
    assert got["S8"][0][2] == "Volatilidade de 7 dias em 5.0%, com retorno de 30 dias de %"
    assert got["S9"][0][2].endswith("de -0.0%")


def test_percent_text_forms(spark):
    values = [0.12345, 0.05, -0.00001, 123456.789, 0.0, None, -0.2]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(percent_text("x")).collect()]
    assert got == ["12.35", "5.0", "-0.0", "12345678.9", "0.0", None, "-20.0"]


def test_date_text_forms(spark):
    texts = ["2026-02-19", " 2026-02-19 ", "2026-02-19 00:00:00", "2026-02-19T00:00:00-05:00",
             "19/02/2026", "2026-02-30", "", "n/a", "#N/A", "NaT", "31/02/2026", "2026-02-19T25:00:00-05:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    day = dt.date(2026, 2, 19)
    assert got == [day, day, day, day, day, None, None, None, None, None, None, None]
