"""Laws of the operators on small generated inputs (all values made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import features, ranking
from marketlake.operators.bars import dedup_bars, project_bars
from tests.helpers import bag

DDL = "symbol string, date date, close double, volume bigint, ingestion_timestamp timestamp"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

bars = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", " A", None]),
        st.one_of(st.none(), st.dates(dt.date(2026, 1, 1), dt.date(2026, 1, 8))),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10.0])),
        st.one_of(st.none(), st.sampled_from([0, 5, 7])),
        st.one_of(st.none(), st.sampled_from([dt.datetime(2026, 2, d, 23) for d in (1, 2, 3)])),
    ),
    max_size=40,
)


def _brute_dedup(rows):
    best = {}
    for sym, day, close, volume, ts in rows:
        rank = (
            close is not None and volume is not None,
            (ts is not None, ts or dt.datetime.min),
            (close is not None, close or 0.0),
            (volume is not None, volume or 0),
        )
        key = (sym, day)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (sym, day, close, volume, ts))
    return [v for _, v in best.values()]


@SETTINGS
@given(rows=bars)
def test_dedup_matches_brute_force_and_is_stable(spark, rows):
    df = spark.createDataFrame(rows, DDL)
    got = dedup_bars(project_bars(df))
    expected = spark.createDataFrame(_brute_dedup(rows), DDL.replace("date date", "trade_date date"))
    assert bag(got) == bag(expected)
    assert bag(dedup_bars(got)) == bag(got)
    assert bag(dedup_bars(project_bars(df.unionByName(df).repartition(3)))) == bag(got)


@SETTINGS
@given(closes=st.lists(st.one_of(st.none(), st.floats(0.0, 200.0, allow_nan=False)), min_size=1, max_size=45),
       cut=st.integers(1, 45))
def test_features_never_depend_on_later_rows(spark, closes, cut):
    rows = [("S", dt.date(2026, 1, 1) + dt.timedelta(days=i), c, 1, None) for i, c in enumerate(closes)]
    schema = "symbol string, trade_date date, close double, volume bigint, ingestion_timestamp timestamp"
    full = features.market_features(spark.createDataFrame(rows, schema))
    prefix = features.market_features(spark.createDataFrame(rows[:cut], schema))
    limit = rows[min(cut, len(rows)) - 1][1]
    assert bag(full.where(full.trade_date <= limit)) == bag(prefix)


@SETTINGS
@given(values=st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from([-0.3, 0.0, 0.1, 0.25])),
              st.one_of(st.none(), st.sampled_from([0.0, 0.05, 0.2])),
              st.one_of(st.none(), st.sampled_from([9.0, 10.0, 11.0]))),
    min_size=1, max_size=30))
def test_ranks_are_one_to_n_and_follow_scores(spark, values):
    rows = [(f"S{i:02d}", dt.date(2026, 1, 5), 1.0, 1, 0.0, r, s7, 10.0, v) for i, (r, v, s7) in enumerate(values)]
    snap = spark.createDataFrame(
        rows,
        "symbol string, trade_date date, close double, volume bigint, return_1d double, return_30d double, "
        "sma_7 double, sma_30 double, volatility_7d double",
    )
    ranked = ranking.asset_ranking(snap).orderBy("rank_position").collect()
    assert [r.rank_position for r in ranked] == list(range(1, len(values) + 1))
    scores = [r.score_final for r in ranked]
    assert all(a >= b for a, b in zip(scores, scores[1:]))
