"""Run-by-run replay against brute-force recomputation per run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import features, history, ranking
from marketlake.operators.bars import resolve_bars
from marketlake.plans import inputs
from marketlake.plans.replay import merge_runs, replay_silver
from marketlake.sources.lake import Lake
from tests.helpers import bag


@pytest.fixture(scope="module")
def bronze(spark, odd):
    return inputs.bronze(spark, odd)


@pytest.fixture(scope="module")
def run_dates(bronze):
    return [r[0] for r in bronze.select("ingestion_date").distinct().orderBy("ingestion_date").collect()]


def _brute_history(bronze, run_dates):
    out = None
    for d in run_dates:
        upto = bronze.where(F.col("ingestion_date") <= F.lit(d))
        snap = features.latest_snapshot(features.market_features(resolve_bars(upto)))
        snap = snap.select(F.lit(d).alias("run_date"), *snap.columns)
        out = snap if out is None else out.unionByName(snap)
    return out


@pytest.fixture(scope="module")
def brute(bronze, run_dates):
    return _brute_history(bronze, run_dates).cache()


def test_history_equals_per_run_recomputation(bronze, brute):
    assert bag(history.snapshot_history(bronze)) == bag(brute)


def test_last_run_equals_current_snapshot(bronze, run_dates):
    hist = history.snapshot_history(bronze).where(F.col("run_date") == F.lit(run_dates[-1])).drop("run_date")
    current = features.latest_snapshot(features.market_features(resolve_bars(bronze)))
    assert bag(hist) == bag(current)


def test_ranking_per_run_matches_single_run_rankings(bronze, brute, run_dates):
    per_run = ranking.asset_ranking(history.snapshot_history(bronze), within=["run_date"])
    for d in run_dates[::6]:
        one = ranking.asset_ranking(brute.where(F.col("run_date") == F.lit(d)).drop("run_date"))
        mine = per_run.where(F.col("run_date") == F.lit(d)).drop("run_date")
        assert bag(mine) == bag(one)


def test_ranking_all_runs_positions(bronze):
    ranked = ranking.asset_ranking(history.snapshot_history(bronze).drop("run_date"))
    positions = sorted(r[0] for r in ranked.select("rank_position").collect())
    assert positions == list(range(1, len(positions) + 1))
    scores = [r.score_final for r in ranked.orderBy("rank_position").select("score_final").collect()]
    assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_alerts_all_runs_repeat_per_run(bronze, brute):
    alerts = al.raise_alerts(history.snapshot_history(bronze).drop("run_date"))
    assert bag(alerts) == bag(al.raise_alerts(brute.drop("run_date")))


def test_replay_resumes_after_stop(spark, bronze, run_dates, brute, scratch):
    lake = Lake(scratch)
    early = bronze.where(F.col("ingestion_date") <= F.lit(run_dates[5]))
    replay_silver(spark, early, lake, runs_per_job=4)
    stored = replay_silver(spark, bronze, lake, runs_per_job=7)
    assert bag(stored) == bag(brute)


def test_tasks_of_the_replay_grow_in_number_with_bronze(bronze, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 2000, raising=False)
    assert history.visible_tails(bronze).rdd.getNumPartitions() >= bronze.count() // 2000


def test_a_long_run_leaves_out_no_bar_of_a_later_tail(spark):
    """Made-up bars: a first run of 40 days, corrected in part by a second that brings few."""
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    stamp = dt.datetime(2026, 3, 1)
    rows = [("AAAA", d, 10.0 + i * i, i, stamp, dt.date(2026, 3, 1)) for i, d in enumerate(days)]
    rows += [("AAAA", days[i], 5.0 + i, i, stamp + dt.timedelta(days=1), dt.date(2026, 3, 2)) for i in (2, 8, 9, 10, 35)]
    rows += [("AAAA", None, 1.0, 1, stamp, dt.date(2026, 3, 1)), (None, days[0], 1.0, 1, stamp, dt.date(2026, 3, 2))]
    made = spark.createDataFrame(rows, "symbol string, date date, close double, volume bigint, ingestion_timestamp timestamp, ingestion_date date")
    runs = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    assert bag(history.snapshot_history(made)) == bag(_brute_history(made, runs))


def test_merge_runs_resumes_and_is_idempotent(spark, bronze, scratch):
    root = f"{scratch}/bars"
    merge_runs(spark, bronze, root, stop_after=3)
    final = merge_runs(spark, bronze, root)
    again = merge_runs(spark, bronze, root)
    expected = resolve_bars(bronze)
    assert bag(final) == bag(expected)
    assert bag(again) == bag(expected)


def test_merge_run_is_an_upsert(bronze, run_dates):
    from marketlake.plans.replay import merge_run

    first = bronze.where(F.col("ingestion_date") <= F.lit(run_dates[3]))
    nxt = bronze.where(F.col("ingestion_date") == F.lit(run_dates[4]))
    merged = merge_run(resolve_bars(first), nxt)
    assert bag(merged) == bag(resolve_bars(first.unionByName(nxt)))
    assert bag(merge_run(merged, nxt)) == bag(merged)
