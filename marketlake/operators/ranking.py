"""Gold asset ranking: trend signal, composite score and global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import strictly_greater
from marketlake.operators.positions import row_positions
from marketlake.schemas import RANKING, names

RANKING_COLUMNS = names(RANKING)


def trend_signal() -> Column:
    """1 when the 7-row average is above the 30-row one on that row, else 0.

    A level test, not a crossover. NULL averages give 0, and averages that are
    mathematically equal (a constant price) give 0 whatever the rounding noise.
    """
    return F.when(strictly_greater("sma_7", "sma_30"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def score_final() -> Column:
    """``coalesce(return_30d, 0) - coalesce(volatility_7d, 0) + trend_signal``, left to right."""
    return (
        F.coalesce(F.col("return_30d"), F.lit(0.0))
        - F.coalesce(F.col("volatility_7d"), F.lit(0.0))
        + F.col("trend_signal").cast("double")
    )


def with_scores(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("trend_signal", trend_signal()).withColumn("score_final", score_final())


def rank_order() -> list[Column]:
    """Score descending, then return_30d descending, volatility_7d ascending,
    symbol ascending, trade_date descending; NULLs last; raw values as tie-breakers.

    Rows tied on all of these (the same bar stored by several runs) are
    further ordered by their remaining values so that positions are stable
    from one run of the query to the next.
    """
    return [
        F.col("score_final").desc_nulls_last(),
        F.col("return_30d").desc_nulls_last(),
        F.col("volatility_7d").asc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
        F.col("trade_date").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("close", "volume", "return_1d", "sma_7", "sma_30")],
    ]


def asset_ranking(snapshot: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Snapshot rows with trend, score and a 1..N rank, in stored column order.

    ``within`` ranks each group on its own (for example one run's snapshot).
    """
    within = within or []
    scored = with_scores(snapshot)
    ranked = row_positions(scored, rank_order(), name="rank_position", within=within)
    return ranked.select(*within, *RANKING_COLUMNS)


def top_k_assets(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The k best-ranked rows of asset_ranking.

    Only k rows are needed, so the global order is a bounded top-k
    (``TakeOrderedAndProject``) and positions are numbered over those k rows.
    """
    best = with_scores(snapshot).orderBy(*rank_order()).limit(k)
    numbered = best.withColumn("rank_position", F.row_number().over(Window.orderBy(*rank_order())).cast("bigint"))
    return numbered.select(*RANKING_COLUMNS)


def market_of_symbols(watchlist: DataFrame) -> DataFrame:
    """A symbol's market: its single distinct non-NULL market, else NULL."""
    per_symbol = (
        watchlist.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count_distinct("market").alias("_markets"), F.max("market").alias("_market"))
    )
    return per_symbol.select(
        "symbol", F.when(F.col("_markets") == 1, F.col("_market")).alias("market")
    )


def ranking_by_market(ranking: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each ranking row's position among the rows of its market (NULL market a group)."""
    with_market = ranking.select("symbol", "rank_position").join(
        market_of_symbols(watchlist), on="symbol", how="left"
    )
    ranked = row_positions(
        with_market, [F.col("rank_position").asc_nulls_last()], name="market_rank", within=["market"]
    )
    return ranked.select("market", "symbol", "rank_position", "market_rank")
