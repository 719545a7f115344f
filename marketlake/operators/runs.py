"""Operational views over the scheduler's run log and the provider's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.bars import KEYS, preference, project_bars
from marketlake.operators.ranking import market_of_symbols
from marketlake.sources.tables import expected_symbols


def partition_inventory(bronze: DataFrame) -> DataFrame:
    """Per ingestion_date: rows, distinct symbols, rows without a run time, trading-day span.

    Two plain aggregations instead of a distinct count next to other
    aggregates (which would copy every row once per aggregate group): first
    per (ingestion_date, symbol), reduced map-side, then per ingestion_date.
    """
    per_symbol = bronze.groupBy("ingestion_date", "symbol").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("ingestion_timestamp").isNull().cast("bigint")).alias("_null_ts"),
        F.min("date").alias("_min"),
        F.max("date").alias("_max"),
    )
    return per_symbol.groupBy("ingestion_date").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("symbol").cast("bigint").alias("symbols"),
        F.sum("_null_ts").cast("bigint").alias("null_timestamp_rows"),
        F.min("_min").alias("min_trade_date"),
        F.max("_max").alias("max_trade_date"),
    )


def bar_revisions(bronze: DataFrame) -> DataFrame:
    """Bars whose non-NULL close took two or more distinct values across fetches."""
    keyed = bronze.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    # Per bar, the sets of its closes and run times hold at most one entry per
    # run that fetched it; they merge map-side, with no row copies per distinct count.
    per_bar = keyed.groupBy("symbol", F.col("date").alias("trade_date")).agg(
        F.size(F.collect_set("close")).cast("bigint").alias("versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.size(F.collect_set("ingestion_timestamp")).cast("bigint").alias("runs"),
    )
    return per_bar.where(F.col("versions") >= 2)


def catch_up_runs(runs: DataFrame) -> DataFrame:
    """Logical dates with no successful run: tries and the state of the last try."""
    per_date = runs.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("tries"),
        F.max((F.col("state") == "success").cast("int")).alias("_succeeded"),
        F.max_by("state", F.struct("try_number", "started_at")).alias("last_state"),
    )
    return per_date.where(F.coalesce(F.col("_succeeded"), F.lit(0)) == 0).select("logical_date", "tries", "last_state")


def fetch_error_summary(attempts: DataFrame) -> DataFrame:
    """Provider call outcomes per run: calls, distinct symbols, mean latency."""
    return attempts.groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("symbol").alias("symbols"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )


def run_coverage(runs: DataFrame, bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per scheduler run: bars it wrote, symbols fetched, watchlist symbols missed.

    A run's bars are those stamped with its start time. Missed symbols are
    counted as expected minus expected-and-delivered, so no run is paired
    with every watchlist symbol.
    """
    expected = expected_symbols(watchlist)
    stamped = bronze.where(F.col("ingestion_timestamp").isNotNull())
    per_run = stamped.groupBy("ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("bar_rows"), F.count_distinct("symbol").alias("symbols_fetched")
    )
    delivered = (
        stamped.select("ingestion_timestamp", "symbol").where(F.col("symbol").isNotNull()).distinct()
        .join(expected, on="symbol", how="left_semi")
        .groupBy("ingestion_timestamp").agg(F.count(F.lit(1)).alias("_expected_delivered"))
    )
    n_expected = expected.agg(F.count(F.lit(1))).scalar()
    joined = (
        runs.select("run_id", "logical_date", "state", "started_at")
        .join(per_run, runs["started_at"] == per_run["ingestion_timestamp"], "left")
        .drop("ingestion_timestamp")
        .join(delivered, F.col("started_at") == delivered["ingestion_timestamp"], "left")
    )
    return joined.select(
        "run_id",
        "logical_date",
        "state",
        F.coalesce("bar_rows", F.lit(0)).cast("bigint").alias("bar_rows"),
        F.coalesce("symbols_fetched", F.lit(0)).cast("bigint").alias("symbols_fetched"),
        n_expected.cast("bigint").alias("expected_assets"),
        (n_expected - F.coalesce("_expected_delivered", F.lit(0))).cast("bigint").alias("missing_assets"),
    )


def stopped_runs(runs: DataFrame) -> DataFrame:
    """Runs that were stopped part-way: still 'running' with no end time."""
    return runs.where((F.col("state") == "running") & F.col("ended_at").isNull())


def restart_stopped_run(runs: DataFrame, bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(run, symbol) pairs a stopped run still owes: watchlist symbols it has no bar for.

    The stopped runs are few (a handful of log rows), so they are carried to
    the watchlist as a literal array and exploded there, then the delivered
    (run, symbol) pairs are removed with an anti join.
    """
    stopped = stopped_runs(runs).select("run_id", "logical_date", "started_at").collect()
    expected = expected_symbols(watchlist)
    if not stopped:
        return expected.select(
            F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("date").alias("logical_date"), "symbol"
        ).limit(0)
    owed_runs = F.array(*[
        F.struct(
            F.lit(r["run_id"]).cast("bigint").alias("run_id"),
            F.lit(r["logical_date"]).cast("date").alias("logical_date"),
            F.lit(r["started_at"]).cast("timestamp").alias("started_at"),
        )
        for r in stopped
    ])
    pairs = expected.select("symbol", F.inline(owed_runs))
    delivered = bronze.select(F.col("ingestion_timestamp").alias("started_at"), "symbol").where(
        F.col("symbol").isNotNull()
    ).distinct()
    owed = pairs.join(delivered, on=["started_at", "symbol"], how="left_anti")
    return owed.select("run_id", "logical_date", "symbol")


def symbol_coverage_gaps(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per symbol with a known market: trading days of its market it has no bar for.

    The market calendar is taken from the data: the days on which any symbol
    of that market has a resolved bar. Each market day gets its position in
    the calendar; a symbol's expected days between its first and last bar are
    the difference of two positions, so no symbol is paired with every
    calendar day. ``bars`` are resolved bars (symbol, trade_date, ...).
    """
    dated = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    with_market = dated.select("symbol", "trade_date").join(
        market_of_symbols(watchlist).where(F.col("market").isNotNull()), on="symbol", how="inner"
    )
    # Distinct trading days per market: at most a few thousand per market.
    calendar = with_market.select("market", "trade_date").distinct()
    calendar = calendar.withColumn(
        "_day", F.row_number().over(Window.partitionBy("market").orderBy("trade_date"))
    )
    spans = with_market.groupBy("symbol", "market").agg(
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.count(F.lit(1)).alias("bar_days"),
    )
    first = calendar.select("market", F.col("trade_date").alias("first_trade_date"), F.col("_day").alias("_first"))
    last = calendar.select("market", F.col("trade_date").alias("last_trade_date"), F.col("_day").alias("_last"))
    joined = spans.join(first, on=["market", "first_trade_date"]).join(last, on=["market", "last_trade_date"])
    expected = (F.col("_last") - F.col("_first") + 1).cast("bigint")
    return joined.select(
        "symbol",
        "market",
        "first_trade_date",
        "last_trade_date",
        expected.alias("expected_days"),
        F.col("bar_days").cast("bigint").alias("bar_days"),
        (expected - F.col("bar_days")).cast("bigint").alias("missing_days"),
    )


def quality_drift(bronze: DataFrame, runs_before: int = 8) -> DataFrame:
    """Each run's data quality beside what was typical of the runs before it.

    One row per ingestion date and metric: ``rows``, ``symbols``, ``null_share``
    (rows without close or volume), ``repeat_share`` (rows beyond the first of a
    bar) and ``changed_share`` (of the bars that the previous run holds too, those
    with another close). ``typical`` is the median of up to ``runs_before`` earlier
    runs. ``alarm`` is set when rows or symbols fall below 0.8 of it, or a share
    exceeds twice of it. Later runs never change earlier rows.
    """
    bars = project_bars(bronze, keep=("ingestion_date",))
    gap = F.col("close").isNull() | F.col("volume").isNull()
    per_bar = bars.groupBy("ingestion_date", *KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(gap).alias("gaps"), F.max(preference())["close"].alias("close")
    )
    # One row per run.
    in_order = Window.orderBy("ingestion_date")
    dates = bronze.select("ingestion_date").distinct().select("ingestion_date", F.lag("ingestion_date").over(in_order).alias("_previous"))
    earlier = F.lag(F.struct("ingestion_date", "close")).over(Window.partitionBy(*KEYS).orderBy("ingestion_date"))
    followed = per_bar.withColumn("_earlier", earlier).join(F.broadcast(dates), "ingestion_date")
    shared = F.coalesce(F.col("_earlier.ingestion_date") == F.col("_previous"), F.lit(False))
    changed = shared & ~F.col("close").eqNullSafe(F.col("_earlier.close"))
    # By symbol first, so that symbols are counted without a copy of the rows.
    per_symbol = followed.groupBy("ingestion_date", "symbol").agg(
        F.sum("rows").alias("rows"), F.sum("gaps").alias("gaps"), F.count(F.lit(1)).alias("bars"),
        F.count_if(shared).alias("shared"), F.count_if(changed).alias("changed"),
    )
    per_run = per_symbol.groupBy("ingestion_date").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("rows", "gaps", "bars", "shared", "changed")],
        F.count("symbol").cast("double").alias("symbols"),
    )
    metrics = {
        "rows": F.col("rows"),
        "symbols": F.col("symbols"),
        "null_share": F.col("gaps") / F.col("rows"),
        "repeat_share": (F.col("rows") - F.col("bars")) / F.col("rows"),
        "changed_share": F.try_divide("changed", "shared"),
    }
    values = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in metrics.items()])
    measured = per_run.select(F.col("ingestion_date").alias("run_date"), F.inline(values))
    window = Window.partitionBy("metric").orderBy("run_date").rowsBetween(-runs_before, -1)
    past = measured.withColumn("_past", F.sort_array(F.collect_list("value").over(window)))
    at = lambda place: F.get("_past", F.floor(place).cast("int"))
    typical = past.withColumn("typical", (at((F.size("_past") - 1) / 2) + at(F.size("_past") / 2)) / 2)
    low = F.col("metric").isin("rows", "symbols") & (F.col("value") < 0.8 * F.col("typical"))
    high = F.col("metric").endswith("_share") & (F.col("value") > 2 * F.col("typical"))
    return typical.select("run_date", "metric", "value", "typical", F.coalesce(low | high, F.lit(False)).alias("alarm"))
