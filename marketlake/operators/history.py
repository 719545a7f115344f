"""Run-by-run replay of silver: the snapshot each bronze run would have stored.

The snapshot as of run D is latest_snapshot over the bars ingested up to D.
Recomputing it once per run costs runs x history. Instead, every run is
computed in one pass:

1. Each bar key (symbol, trade_date) gets its best observation per run. Only
   those of the 31 newest keys that a run brought for the symbol stay: all
   others are out of the tail from that run on. Over runs, a key gets a
   running best: the version valid from that run on.
2. The latest dated row's features need only the 31 latest dated rows of
   its series. A key stops mattering once 31 later-dated keys are visible;
   that happens at the latest first appearance among its 31 next keys (an
   upper bound, exact after step 4). So each version is expanded only over
   the runs in which it can still be in the tail.

After the per-run reduction the rows are shuffled once more, on symbol; every
later window (per bar key, per symbol, per run and symbol) is clustered by
a key set containing symbol and reuses that partitioning. The number of
partitions follows the number of bronze rows, so a task's share stays the same
however large bronze grows.
3. Runs are numbered through a small table of distinct ingestion dates.
4. Per (run, symbol): the 31 newest visible keys, their features, the
   latest row, exactly as for a single snapshot.

Late bars that land in the middle of a series are visible from their run
on, and every later run's tail accounts for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.alerts import raise_alerts
from marketlake.operators.bars import dedup_bars, preference, project_bars
from marketlake.operators.features import TAIL_ROWS, snapshot_from_bars

RUN = "_run"
BROADCAST_MAX_RUNS = 100_000
# Bronze rows, or rows of stored tails, whose series one task replays.
TASK_ROWS = 500_000


def run_sizes(bronze: DataFrame) -> dict:
    """The number of rows of each non-NULL ingestion date, in ascending order of dates.

    One value per bronze run: a few hundred per year of daily runs, so the
    list is small enough for the driver and its size is known exactly.
    """
    rows = bronze.where(F.col("ingestion_date").isNotNull()).groupBy("ingestion_date").agg(F.count(F.lit(1))).collect()
    return dict(sorted((r[0], r[1]) for r in rows))


def run_dates(bronze: DataFrame) -> list:
    """Distinct non-NULL ingestion dates, ascending."""
    return list(run_sizes(bronze))


def run_index(bronze: DataFrame, dates: list | None = None) -> DataFrame:
    """The run dates numbered 1..R, as a small DataFrame."""
    dates = run_dates(bronze) if dates is None else dates
    spark = bronze.sparkSession
    return spark.createDataFrame([(d, i) for i, d in enumerate(dates, start=1)], f"ingestion_date date, {RUN} int")


def _join_runs(df: DataFrame, runs: DataFrame, n_runs: int, on: str) -> DataFrame:
    # The run table has exactly n_runs rows; broadcast it only under the bound.
    side = F.broadcast(runs) if n_runs <= BROADCAST_MAX_RUNS else runs
    return df.join(side, on=on, how="inner")


def _tasks(spark: SparkSession, rows: int) -> int:
    return max(-(-rows // TASK_ROWS), spark.sparkContext.defaultParallelism)


def run_tails(bronze: DataFrame, rows: int | None = None) -> DataFrame:
    """Each run's best observation per bar, for the 31 newest bars it brought of a symbol.

    No other bar of the run can be in a snapshot's tail. A run's rows here depend on that
    run alone, so they can be stored and serve every later replay. ``rows`` is the number
    of bronze rows, where it is known. Columns are those of bars, and ingestion_date.
    """
    tasks = _tasks(bronze.sparkSession, bronze.count() if rows is None else rows)
    # Shuffled before they are reduced: a reduction where files are read would sort a whole file split in one task.
    # Both shuffles state their number of partitions: left to Spark, few large ones may be made of many.
    dealt = project_bars(bronze, keep=("ingestion_date",)).repartition(tasks, "symbol", "trade_date", "ingestion_date")
    # Grouped in the order in which the next step sorts, which then finds its rows nearly sorted.
    best = dedup_bars(dealt, ["symbol", "ingestion_date", "trade_date"])
    # One shuffle on symbol serves every later window (per key, per symbol,
    # per run and symbol). A symbol's rows here are one per bar and run that
    # fetched it, already reduced, so a hot symbol stays bounded.
    newest_of_run = Window.partitionBy("symbol", "ingestion_date").orderBy(F.col("trade_date").desc_nulls_last())
    numbered = best.repartition(tasks, "symbol").withColumn("_pos", F.row_number().over(newest_of_run))
    return numbered.where(F.col("_pos") <= TAIL_ROWS).drop("_pos")


def visible_tails(
    bronze: DataFrame, first_run: int = 1, last_run: int | None = None, sizes: dict | None = None
) -> DataFrame:
    """Bars as of each run, restricted to keys that can be in a snapshot tail.

    Columns: ``_run``, symbol, trade_date, close, volume, ingestion_timestamp.
    Only runs numbered ``first_run`` through ``last_run`` are produced. ``sizes``
    is what ``run_sizes`` returns, where it is known.
    """
    sizes = run_sizes(bronze) if sizes is None else sizes
    return _as_of_runs(run_tails(bronze, sum(sizes.values())), list(sizes), first_run, last_run)


def _as_of_runs(tails: DataFrame, dates: list, first_run: int, last_run: int | None) -> DataFrame:
    """visible_tails from the ``run_tails`` of the runs on ``dates``, partitioned by symbol."""
    n_runs = len(dates)
    per_symbol = _join_runs(tails, run_index(tails, dates), n_runs, "ingestion_date").withColumn("_best", preference())

    by_key = Window.partitionBy("symbol", "trade_date").orderBy(RUN)
    keys_in_order = Window.partitionBy("symbol").orderBy(F.col("trade_date").asc_nulls_last())
    versions = per_symbol.select(
        "symbol",
        "trade_date",
        RUN,
        F.max("_best").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias("_asof"),
        F.coalesce(F.lead(RUN).over(by_key), F.lit(n_runs + 1)).alias("_next"),
        F.min(RUN).over(by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first"),
        F.dense_rank().over(keys_in_order).alias("_key"),
    )
    # Exit bound per dated key: the latest first appearance among its next 31
    # dated keys (a range frame over the dense key number); keys with fewer
    # than 31 dated keys after them never leave the tail.
    symbol_keys = Window.partitionBy("symbol")
    next_keys = Window.partitionBy("symbol").orderBy("_key").rangeBetween(1, TAIL_ROWS)
    last_dated = F.max(F.when(F.col("trade_date").isNotNull(), F.col("_key"))).over(symbol_keys)
    bounded = versions.select(
        "symbol",
        "trade_date",
        RUN,
        "_asof",
        "_next",
        F.when(
            F.col("trade_date").isNotNull() & (last_dated - F.col("_key") >= TAIL_ROWS),
            F.max("_first").over(next_keys),
        ).otherwise(F.lit(n_runs + 1)).alias("_exit"),
    )
    lo = F.greatest(F.col(RUN), F.lit(first_run))
    hi = F.least(F.col("_next"), F.col("_exit"), F.lit((last_run or n_runs) + 1)) - 1
    expanded = bounded.where(lo <= hi).select(
        "symbol", "trade_date", F.explode(F.sequence(lo, hi)).alias(RUN), "_asof"
    )
    return expanded.select(
        RUN,
        "symbol",
        "trade_date",
        F.col("_asof.close").alias("close"),
        F.col("_asof.volume").alias("volume"),
        F.col("_asof.ingestion_timestamp").alias("ingestion_timestamp"),
    )


def snapshot_history(
    bronze: DataFrame, first_run: int = 1, last_run: int | None = None, dates: list | None = None
) -> DataFrame:
    """(run_date, snapshot row) for every bronze run numbered ``first_run`` to ``last_run``."""
    sizes = run_sizes(bronze)
    sizes = sizes if dates is None else {d: sizes.get(d, 0) for d in dates}
    return _snapshots(visible_tails(bronze, first_run, last_run, sizes), list(sizes))


def snapshots_of_tails(tails: DataFrame, dates: list, first_run: int = 1) -> DataFrame:
    """snapshot_history of the runs on ``dates`` from their stored ``run_tails``."""
    dealt = tails.repartition(_tasks(tails.sparkSession, tails.count()), "symbol")
    return _snapshots(_as_of_runs(dealt, dates, first_run, None), dates)


def _snapshots(visible: DataFrame, dates: list) -> DataFrame:
    snaps = snapshot_from_bars(visible, by=[RUN, "symbol"])
    dated = _join_runs(snaps, run_index(visible, dates), len(dates), RUN)
    return dated.select(F.col("ingestion_date").alias("run_date"), *[c for c in snaps.columns if c != RUN])


def gold_scope_comparison(history_rows: DataFrame) -> DataFrame:
    """Per run date: gold over the latest snapshot versus over every stored snapshot.

    ``history_rows`` is snapshot_history's output. For each run date D:
    ranking and alert rows when gold ranks only D's snapshot, the same
    counts when it ranks every snapshot stored up to D, and how many of the
    latter alerts repeat a (symbol, trade_date, alert_type) already raised
    by an earlier run. The running totals are windows over one row per run.
    """
    alerts = raise_alerts(history_rows, keep=["run_date"])
    ranking_rows = history_rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("latest_ranking_rows"))
    alert_rows = alerts.groupBy("run_date").agg(F.count(F.lit(1)).alias("latest_alert_rows"))
    first_raised = alerts.groupBy("symbol", "trade_date", "alert_type").agg(F.min("run_date").alias("run_date"))
    new_keys = first_raised.groupBy("run_date").agg(F.count(F.lit(1)).alias("_new_alert_keys"))
    per_run = (
        ranking_rows.join(alert_rows, on="run_date", how="left")
        .join(new_keys, on="run_date", how="left")
        .na.fill(0, ["latest_alert_rows", "_new_alert_keys"])
    )
    # One row per run: a few hundred rows per year of daily runs.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_run.select(
        "run_date",
        F.col("latest_ranking_rows").cast("bigint").alias("latest_ranking_rows"),
        F.sum("latest_ranking_rows").over(so_far).cast("bigint").alias("all_runs_ranking_rows"),
        F.col("latest_alert_rows").cast("bigint").alias("latest_alert_rows"),
        F.sum("latest_alert_rows").over(so_far).cast("bigint").alias("all_runs_alert_rows"),
        (F.sum("latest_alert_rows").over(so_far) - F.sum("_new_alert_keys").over(so_far))
        .cast("bigint")
        .alias("repeated_alerts"),
    )
