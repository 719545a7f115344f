"""What the lake's prices, alerts and rankings tell over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.alerts import DEFAULT_RULES, raise_alerts
from marketlake.operators.features import series_window

BENCHMARK = "QBX11.SA"


def alert_episodes(features: DataFrame) -> DataFrame:
    """Runs of consecutive rows of a symbol's series on which the same alert fires.

    Each has its first and last day, its length in rows, the metric's worst value
    with that value's severity, and whether it still lasts on the newest row. A row on
    which the alert does not fire ends it; days without a bar do not.
    """
    w = series_window()
    numbered = features.where(F.col("trade_date").isNotNull()).withColumn("_row", F.row_number().over(w))
    newest = Window.partitionBy("symbol")
    fired = raise_alerts(numbered.withColumn("_rows", F.max("_row").over(newest)), keep=["_row", "_rows"])
    # Rows of one episode are as far apart in the series as among the rows that fired.
    among = F.row_number().over(Window.partitionBy("symbol", "alert_type").orderBy("_row"))
    metric = F.coalesce(*[F.when(F.col("alert_type") == r.alert_type, F.col(r.metric)) for r in DEFAULT_RULES])
    falling = F.col("alert_type").isin(*[r.alert_type for r in DEFAULT_RULES if r.op.startswith("<")])
    worst = F.struct(F.when(falling, -metric).otherwise(metric).alias("strength"), metric.alias("peak"), "severity")
    episodes = fired.select("*", (F.col("_row") - among).alias("_episode"), worst.alias("_worst")).groupBy("symbol", "alert_type", "_episode")
    found = episodes.agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.max("_worst").alias("_worst"),
        (F.max("_row") == F.max("_rows")).alias("ongoing"),
    )
    return found.select("symbol", "alert_type", "start_date", "end_date", "trading_days", "_worst.peak", "_worst.severity", "ongoing")


def asset_risk(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return, volatility, worst fall from a peak, and dependence on the benchmark, per symbol.

    ``bars`` are resolved bars; those without symbol, date or positive close are left
    out. Beta and correlation use the days on which both symbol and benchmark have a return.
    """
    w = series_window()
    known = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & (F.col("close") > 0))
    daily = known.select(
        "symbol",
        "trade_date",
        "close",
        (F.col("close") / F.lag("close").over(w) - 1).alias("_return"),
        (F.col("close") / F.max("close").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1).alias("_fall"),
    )
    market = daily.where((F.col("symbol") == benchmark) & F.col("_return").isNotNull()).select("trade_date", F.col("_return").alias("_market"))
    # The benchmark has one row per trading day, about 250 a year.
    together = daily.join(F.broadcast(market), "trade_date", "left")
    common = F.col("_return").isNotNull() & F.col("_market").isNotNull()
    own, other = F.when(common, F.col("_return")), F.when(common, F.col("_market"))
    found = together.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        (F.max(F.struct("trade_date", "close"))["close"] / F.min(F.struct("trade_date", "close"))["close"] - 1).alias("total_return"),
        F.stddev_samp("_return").alias("volatility"),
        F.min("_fall").alias("max_drawdown"),
        F.count(own).alias("common_days"),
        F.covar_samp(own, other).alias("_covariance"),
        F.var_samp(own).alias("_own"),
        F.var_samp(other).alias("_other"),
    )
    return found.select(
        "symbol", "first_date", "last_date", "total_return", "volatility", "max_drawdown", "common_days",
        F.try_divide("_covariance", "_other").alias("beta"),
        F.try_divide(F.col("_covariance"), F.sqrt("_own") * F.sqrt("_other")).alias("correlation"),
    )


def ranking_backtest(rankings: DataFrame) -> DataFrame:
    """What each fifth of a run's ranking returned until the next run.

    ``rankings`` holds each run's ranking with its ``run_date``. An asset counts
    when the next run has a later bar of it and both closes are positive.
    """
    # One row per run.
    runs = rankings.groupBy("run_date").agg(F.count(F.lit(1)).alias("_ranked"))
    runs = runs.withColumn("_next_run", F.lead("run_date").over(Window.orderBy("run_date")))
    later = Window.partitionBy("symbol").orderBy("run_date")
    ahead = F.lead(F.struct("run_date", "trade_date", "close")).over(later)
    paired = rankings.where(F.col("symbol").isNotNull()).withColumn("_ahead", ahead).join(F.broadcast(runs), "run_date")
    counts = (F.col("_ahead.run_date") == F.col("_next_run")) & (F.col("_ahead.trade_date") > F.col("trade_date"))
    priced = (F.col("close") > 0) & (F.col("_ahead.close") > 0)
    fifth = 1 + F.floor(5 * (F.col("rank_position") - 1) / F.col("_ranked"))
    forward = paired.where(counts & priced).select(
        "run_date", fifth.cast("int").alias("fifth"), (F.col("_ahead.close") / F.col("close") - 1).alias("_return")
    )
    return forward.groupBy("run_date", "fifth").agg(
        F.count(F.lit(1)).alias("assets"),
        F.avg("_return").alias("mean_return"),
        F.avg((F.col("_return") > 0).cast("int")).alias("share_up"),
    )


def failing_symbols(attempts: DataFrame) -> DataFrame:
    """The symbols whose last provider call failed: since when, how often, and how.

    An empty answer is a failure too. Calls are ordered by time, then by id.
    """
    call = F.struct("requested_at", "attempt_id", "outcome", "error_text")
    ok = F.col("outcome") == "ok"
    last = attempts.groupBy("symbol").agg(F.max(call).alias("last"), F.max(F.when(ok, call)).alias("last_ok"))
    failing = last.where(F.col("last.outcome") != "ok")
    since = F.col("last_ok").isNull() | (F.struct("requested_at", "attempt_id") > F.struct("last_ok.requested_at", "last_ok.attempt_id"))
    # The group carries the last call through, so its text is shuffled once per symbol.
    calls = attempts.select("symbol", "requested_at", "attempt_id").join(failing.select("symbol", "last_ok"), "symbol").where(since)
    counted = calls.groupBy("symbol").agg(F.min("requested_at").alias("failing_since"), F.count(F.lit(1)).alias("failed_calls"))
    return failing.join(counted, "symbol").select(
        "symbol", "failing_since", "failed_calls",
        F.col("last_ok.requested_at").alias("last_ok_at"),
        F.col("last.outcome").alias("last_outcome"),
        F.col("last.error_text").alias("last_error"),
    )


def abnormal_moves(bars: DataFrame, benchmark: str = BENCHMARK, days: int = 60, limit: float = 3.0) -> DataFrame:
    """Days on which a symbol moved far more than its benchmark explains.

    Each return is compared with the least-squares line of the symbol's returns on
    the benchmark's over the ``days`` common days before it; ``score`` is its
    distance from the line in standard deviations of that line's residuals. Days
    with a score beyond ``limit`` are returned. No row depends on later days.
    """
    known = bars.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & (F.col("close") > 0))
    daily = known.select("symbol", "trade_date", (F.col("close") / F.lag("close").over(series_window()) - 1).alias("daily_return"))
    daily = daily.where(F.col("daily_return").isNotNull())
    market = daily.where(F.col("symbol") == benchmark).select("trade_date", F.col("daily_return").alias("benchmark_return"))
    # The benchmark has one row per trading day, about 250 a year.
    common = daily.where(F.col("symbol") != benchmark).join(F.broadcast(market), "trade_date")
    before = series_window().rowsBetween(-days, -1)
    own, other = F.col("daily_return"), F.col("benchmark_return")
    lines = common.select(
        "symbol", "trade_date", "daily_return", "benchmark_return",
        F.count(own).over(before).alias("_days"),
        (F.min(other).over(before) < F.max(other).over(before)).alias("_varies"),
        F.avg(own).over(before).alias("_own"),
        F.avg(other).over(before).alias("_other"),
        F.regr_sxx(own, other).over(before).alias("_sxx"),
        F.regr_sxy(own, other).over(before).alias("_sxy"),
        F.regr_syy(own, other).over(before).alias("_syy"),
    ).where((F.col("_days") == days) & F.col("_varies"))
    slope = F.try_divide("_sxy", "_sxx")
    residual = F.sqrt(F.greatest(F.col("_syy") - slope * F.col("_sxy"), F.lit(0.0)) / (days - 2))
    tested = lines.select("*", (F.col("_own") + slope * (other - F.col("_other"))).alias("expected_return"), residual.alias("_residual"))
    scored = tested.where(F.col("_residual") >= 1e-9).withColumn("score", (own - F.col("expected_return")) / F.col("_residual"))
    found = scored.where(F.abs("score") > limit)
    return found.select("symbol", "trade_date", "daily_return", "benchmark_return", "expected_return", "score")
