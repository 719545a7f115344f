"""Jobs that keep stored tables current with bronze, whatever arrives when.

Bronze is looked at by ingestion date. Each date has a state, a name of the rows it
holds now. What was derived from a date is stored with that state, so a job finds what
is new or changed by comparing names: a run that comes late, a second run on a date or
a corrected batch counts as much as today's run, and a job that was stopped goes on
where it was.

``merge_runs`` keeps the table of resolved bars; ``refresh_history`` keeps every
date's snapshot, ranking and alerts as if all runs had come on time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import history, ranking
from marketlake.operators.bars import dedup_bars, project_bars
from marketlake.schemas import BARS, FEATURES, names
from marketlake.session import cut_lineage
from marketlake.sources import fs, versions
from marketlake.sources import lake as lk

COMPACT_EVERY = 10


def run_states(bronze: DataFrame) -> dict[dt.date, str]:
    """The state of each ingestion date, from its rows: their number and a sum of their hashes, in any order."""
    rows = bronze.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*bronze.columns).cast("decimal(38, 0)")).alias("hashes")
    )
    # One row per ingestion date: a few hundred in a year of daily runs.
    return {r["ingestion_date"]: versions.digest([str(r["n"]), str(r["hashes"])]) for r in rows.orderBy("ingestion_date").collect()}


def _merged(spark: SparkSession, root: str) -> dict[dt.date, versions.Part]:
    return versions.newest(versions.parts(spark, f"{root}/runs"))


def merged_runs(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The ingestion dates merged into the table at ``root``, with their states."""
    return {date: p.state for date, p in _merged(spark, root).items()}


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The stored bar table: the newest base whose dates are unchanged, and the dates merged since.

    Each key resolves to its best row under dedup_bars' order, so the result
    is what a table updated in place would hold.
    """
    merged = _merged(spark, root)
    for members in reversed(fs.glob(spark, f"{root}/compacted/*.json")):
        held = json.loads(fs.read_text(spark, members))
        if held.items() <= {d.isoformat(): p.version for d, p in merged.items()}.items():
            since = [p for d, p in merged.items() if d.isoformat() not in held]
            base = spark.read.schema(BARS).parquet(members.removesuffix(".json"))
            return dedup_bars(base.unionByName(versions.read(spark, f"{root}/runs", since, BARS).drop("ingestion_date")))
    return dedup_bars(versions.read(spark, f"{root}/runs", merged.values(), BARS).drop("ingestion_date"))


def compact(spark: SparkSession, root: str) -> None:
    """Write the table whole, as a base that later reads start from."""
    merged = {d.isoformat(): p.version for d, p in _merged(spark, root).items()}
    base = f"{root}/compacted/{versions.new_version()}"
    read_merged(spark, root).hint("rebalance").write.parquet(base)
    fs.write_text(spark, f"{base}.json", json.dumps(merged))


def merge_run(current: DataFrame, run_rows: DataFrame) -> DataFrame:
    """The table after merging one run: a stored row is replaced only by a better one.

    "Better" is dedup_bars' order (complete, newer, higher close, higher
    volume); since the table already holds each key's best row, taking the
    best of table and run per key is exactly the upsert, and merging the same
    run twice changes nothing.
    """
    return dedup_bars(current.unionByName(project_bars(run_rows)))


def merge_runs(
    spark: SparkSession,
    bronze: DataFrame,
    root: str,
    stop_after: int | None = None,
    compact_every: int = COMPACT_EVERY,
    states: dict[dt.date, str] | None = None,
) -> DataFrame:
    """Merge every ingestion date that is new or has changed, in ascending order.

    A merge stores only the date's own best row per key, so it costs the size of
    the date, not of the table. Every ``compact_every`` merges the table is written
    whole as a base that later reads start from. ``stop_after`` merges at most
    that many dates (a bounded step, for example per scheduler tick). ``states``
    names what each date holds (``lake.bronze_states`` reads it from the file
    names); by default the rows are read once to find out. Returns the table.
    """
    done = merged_runs(spark, root)
    pending = [(d, s) for d, s in (states or run_states(bronze)).items() if done.get(d) != s]
    for count, (day, state) in enumerate(pending[:stop_after], start=1):
        best = dedup_bars(project_bars(bronze.where(F.col("ingestion_date") == F.lit(day))))
        versions.write(best, f"{root}/runs", BARS, {day: state})
        if compact_every and count % compact_every == 0:
            compact(spark, root)
    return read_merged(spark, root)


def _so_far(states: dict[dt.date, str]) -> dict[dt.date, str]:
    """For each date a name of everything bronze holds up to it."""
    out, before = {}, ""
    for date, state in sorted(states.items()):
        before = out[date] = versions.digest([before, state])
    return out


def state_of(states: dict[dt.date, str]) -> str:
    """A name of everything bronze holds, as snapshots over all of it carry."""
    return [*_so_far(states).values(), "empty"][len(states) - 1 if states else 0]


def unchanged_rows(spark: SparkSession, lake: lk.Lake, root: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The newest snapshot's rows that still hold, and the symbols whose bars changed since it was stored.

    ``root`` is the bar table. Both are None when no stored snapshot covers all
    dates merged before it.
    """
    merged = versions.parts(spark, f"{root}/runs")
    last = max((p for p in versions.parts(spark, lake.silver) if not p.state.startswith("given")), default=None)
    if last is None or not any(p.version < last.version for p in merged) or any(p.date > last.date for p in merged if p.version < last.version):
        return None, None
    renewed = {p.date for p in merged if p.version > last.version}
    # A date that changed counts with its earlier rows too: bars may be gone from it.
    changed = versions.read(spark, f"{root}/runs", [p for p in merged if p.date in renewed], BARS).select("symbol").distinct()
    rows = versions.read(spark, lake.silver, [last], FEATURES).drop("ingestion_date")
    return rows.join(changed, rows["symbol"].eqNullSafe(changed["symbol"]), "left_anti"), changed


def _stored_tails(spark: SparkSession, bronze: DataFrame, lake: lk.Lake, states: dict[dt.date, str]) -> DataFrame:
    """Every run's tail (``history.run_tails``). Only runs that are new or have changed are read from bronze."""

    def current() -> dict[dt.date, versions.Part]:
        stored = versions.newest(versions.parts(spark, lake.run_tails))
        return {d: p for d, p in stored.items() if states.get(d) == p.state}

    held = current()
    pending = {d: s for d, s in states.items() if d not in held}
    if pending:
        rows = bronze.where(F.col("ingestion_date").isin(*pending)) if held else bronze
        versions.write(history.run_tails(rows), lake.run_tails, BARS, pending)
    return versions.read(spark, lake.run_tails, current().values(), BARS)


def replay_silver(
    spark: SparkSession, bronze: DataFrame, lake: lk.Lake, runs_per_job: int = 50, states: dict[dt.date, str] | None = None
) -> DataFrame:
    """Store, for every ingestion date D, the snapshot over the bronze rows up to D.

    Dates whose snapshot rests on the rows that bronze holds now are left alone,
    so a stopped replay resumes, and a run that arrives late renews its own and every later
    snapshot. What snapshots need of a run is stored too, so earlier runs are not read from
    bronze again. Returns all of silver with ``run_date``.
    """
    states = states or run_states(bronze)
    wanted = _so_far(states)
    stored = versions.newest(versions.parts(spark, lake.silver))
    dates = list(wanted)
    todo = [(d, i) for i, d in enumerate(dates, start=1) if d not in stored or stored[d].state != wanted[d]]
    tails = _stored_tails(spark, bronze, lake, states) if todo else None
    for start in range(0, len(todo), runs_per_job):
        chunk = todo[start : start + runs_per_job]
        upto = tails.where(F.col("ingestion_date") <= F.lit(chunk[-1][0]))
        snaps = history.snapshots_of_tails(upto, dates[: chunk[-1][1]], first_run=chunk[0][1])
        versions.write(snaps.withColumnRenamed("run_date", "ingestion_date"), lake.silver, FEATURES, {d: wanted[d] for d, _ in chunk})
    return lk.read_silver_lake(spark, lake).select(F.col("ingestion_date").alias("run_date"), *names(FEATURES))


def refresh_history(spark: SparkSession, lake: lk.Lake) -> list[dt.date]:
    """Bring every stored snapshot, ranking and alert up to date with the lake's bronze.

    Returns the dates whose gold rows were renewed: none when nothing changed, else
    the first changed date and all after it.
    """
    replay_silver(spark, lk.read_bronze_lake(spark, lake), lake, states=lk.bronze_states(spark, lake))
    silver = versions.newest(versions.parts(spark, lake.silver))
    gold = versions.newest(versions.parts(spark, lake.ranking))
    stale = [p for d, p in silver.items() if d not in gold or gold[d].state != p.state]
    if stale:
        snapshots = cut_lineage(versions.read(spark, lake.silver, stale, FEATURES))
        lk.store_gold(
            ranking.asset_ranking(snapshots, within=["ingestion_date"]),
            al.raise_alerts(snapshots, keep=["ingestion_date"]),
            lake,
            {p.date: p.state for p in stale},
        )
    return sorted(p.date for p in stale)
