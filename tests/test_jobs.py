"""Layer jobs: data written, reports, failure reports, catalog refresh, round trips.

Bars built inline in these tests are made up; the rest come from the test tables.
"""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import features, quality, ranking
from marketlake.operators.bars import resolve_bars
from marketlake.plans import inputs, jobs
from marketlake.schemas import ALERTS, BRONZE
from marketlake.sources import catalog, vendor
from marketlake.sources import lake as lk
from marketlake.streaming.bronze import land_bronze, read_bronze_stream
from tests.helpers import bag

AS_OF = dt.date(2026, 3, 13)
RUN_TS = dt.datetime(2026, 3, 13, 23, 0, tzinfo=dt.timezone.utc)


def _reports(root, layer):
    out = []
    for path in glob.glob(f"{root}/{layer}/validation/ingestion_date=*/*.json"):
        with open(path) as fh:
            out.extend(json.loads(line) for line in fh if line.strip())
    return out


def test_bronze_job_appends_stamped_batch_and_reports(spark, odd, scratch):
    lake = lk.Lake(scratch)
    export, watch = inputs.legacy(spark, odd), inputs.watchlist(spark, odd)
    stored = jobs.bronze_job(spark, lake, export, watch, AS_OF, RUN_TS)
    expected = vendor.fetch_history(export, watch, AS_OF).withColumn("ingestion_timestamp", F.lit(RUN_TS).cast("timestamp"))
    assert bag(stored.select(*BRONZE.fieldNames())) == bag(expected)
    assert {r.ingestion_date for r in stored.select("ingestion_date").distinct().collect()} == {AS_OF}
    (report,) = _reports(scratch, "bronze")
    assert report["layer"] == "bronze" and report["pipeline_status"] == "SUCCESS"
    assert report["status"] in ("SUCCESS", "WARNING")
    assert report["rows_ingested"] == stored.count()


def test_bronze_job_with_no_data_fails_with_report(spark, odd, scratch):
    lake = lk.Lake(scratch)
    export, watch = inputs.legacy(spark, odd), inputs.watchlist(spark, odd)
    with pytest.raises(vendor.NoDataFetched):
        jobs.bronze_job(spark, lake, export, watch, dt.date(2030, 1, 1), RUN_TS)
    (report,) = _reports(scratch, "bronze")
    assert report["status"] == "FAILED" and report["current_step"] == "fetch bars"
    assert lk.read_bronze_lake(spark, lake).count() == 0
    assert not glob.glob(f"{scratch}/bronze/quarantine")


def test_silver_job_stores_snapshot(spark, odd, scratch):
    lake = lk.Lake(scratch)
    bronze = inputs.bronze(spark, odd)
    stored = jobs.silver_job(spark, lake, RUN_TS, bronze=bronze)
    expected = features.latest_snapshot(features.market_features(resolve_bars(bronze)))
    assert bag(stored) == bag(expected)
    (report,) = _reports(scratch, "silver")
    assert report["snapshot_rows"] == expected.count()


def test_gold_job_writes_empty_alerts_with_schema(spark, scratch):
    lake = lk.Lake(scratch)
    snap = spark.createDataFrame(
        [("A", dt.date(2026, 1, 5), 10.0, 1, 0.0, 0.01, 10.0, 10.0, 0.01)],
        "symbol string, trade_date date, close double, volume bigint, return_1d double, return_30d double, "
        "sma_7 double, sma_30 double, volatility_7d double",
    )
    stored = jobs.gold_job(spark, lake, RUN_TS, snapshot=snap)
    assert stored.count() == 1
    alerts = lk.read_alerts_lake(spark, lake)
    assert alerts.count() == 0 and alerts.columns == ALERTS.fieldNames() + ["ingestion_date"]
    (report,) = _reports(scratch, "gold")
    assert report["status"] == "SUCCESS" and report["alert_rows"] == 0


def test_gold_scope_all_repeats_snapshots(spark, scratch):
    lake = lk.Lake(scratch)
    bronze_rows = [("A", dt.date(2026, 1, d), 100.0 + 20 * (d % 2), 10, dt.datetime(2026, 1, 20, 23)) for d in range(1, 12)]
    bronze_rows += [("B", dt.date(2026, 1, d), 50.0, 10, dt.datetime(2026, 1, 20, 23)) for d in range(1, 12)]
    bronze = spark.createDataFrame(bronze_rows, "symbol string, date date, close double, volume bigint, ingestion_timestamp timestamp")
    for day in (20, 21):
        jobs.silver_job(spark, lake, dt.datetime(2026, 1, day, 23, tzinfo=dt.timezone.utc), bronze=bronze)
    jobs.gold_job(spark, lake, dt.datetime(2026, 1, 21, 23, 30, tzinfo=dt.timezone.utc), scope="all")
    ranked = lk.read_ranking_lake(spark, lake)
    assert ranked.count() == 4
    gold = [r for r in _reports(scratch, "gold")][-1]
    assert gold["duplicated_alerts"] == 1 and gold["status"] == "WARNING"
    latest_lake = lk.Lake(f"{scratch}/latest")
    for day in (20, 21):
        jobs.silver_job(spark, latest_lake, dt.datetime(2026, 1, day, 23, tzinfo=dt.timezone.utc), bronze=bronze)
    assert jobs.gold_job(spark, latest_lake, dt.datetime(2026, 1, 21, 23, 30, tzinfo=dt.timezone.utc)).count() == 2


def test_write_bronze_round_trip(spark, odd, scratch):
    lake = lk.Lake(scratch)
    bronze = inputs.bronze(spark, odd)
    lk.append_partition(bronze, lake.bronze, BRONZE)
    assert bag(lk.read_bronze_lake(spark, lake)) == bag(bronze)
    lk.append_partition(bronze.limit(10), lake.bronze, BRONZE)
    assert lk.read_bronze_lake(spark, lake).count() == bronze.count() + 10


def test_partitions_visible_only_after_recovery(spark, odd, scratch):
    lake = lk.Lake(scratch)
    database = "gold_recovery_test"
    snap = features.latest_snapshot(features.market_features(resolve_bars(inputs.bronze(spark, odd))))
    catalog.register_gold_tables(spark, lake, database)
    jobs.gold_job(spark, lake, RUN_TS, snapshot=snap)
    assert spark.table(f"{database}.asset_ranking").count() == 0
    catalog.recover_partitions(spark, database)
    assert spark.table(f"{database}.asset_ranking").count() == snap.count()
    assert catalog.partitions(spark, database).count() == 2


def test_lake_refresh_chain(spark, odd, scratch):
    lake = lk.Lake(scratch)
    bronze = inputs.bronze(spark, odd)
    export, watch = inputs.legacy(spark, odd), inputs.watchlist(spark, odd)
    stored = jobs.lake_refresh(spark, lake, export, watch, AS_OF, RUN_TS, earlier_bronze=bronze, database="gold_refresh_test")
    batch = vendor.fetch_history(export, watch, AS_OF).withColumn("ingestion_timestamp", F.lit(RUN_TS).cast("timestamp"))
    everything = bronze.unionByName(batch, allowMissingColumns=True)
    expected = ranking.asset_ranking(features.latest_snapshot(features.market_features(resolve_bars(everything))))
    assert bag(stored.drop("ingestion_date")) == bag(expected)
    assert {r["layer"] for r in _reports(scratch, "bronze") + _reports(scratch, "silver") + _reports(scratch, "gold")} == {
        "bronze", "silver", "gold"}


def test_vendor_import_quarantines_unparseable_dates(spark, odd, scratch):
    lake = lk.Lake(scratch)
    export = inputs.legacy(spark, odd)
    stored = jobs.import_vendor_export(spark, lake, export, AS_OF)
    parsed = vendor.to_bronze(export)
    assert bag(stored.select(*BRONZE.fieldNames())) == bag(parsed.where(F.col("date").isNotNull()))
    quarantined = spark.read.parquet(f"{scratch}/bronze/quarantine")
    assert quarantined.count() == parsed.where(F.col("date").isNull()).count()
    assert set(quarantined.columns) >= {"date_text", "reason"}


def test_gold_report_flags(spark):
    ranking_rows = spark.createDataFrame(
        [("A", dt.date(2026, 1, 5), 1.0, 1), ("B", dt.date(2026, 1, 5), 0.5, 1), (None, None, None, 0)],
        "symbol string, trade_date date, score_final double, rank_position bigint",
    )
    alert_rows = spark.createDataFrame(
        [("A", dt.date(2026, 1, 5), 0.1, 0.1, "HIGH_VOLATILITY", "x", "LOW"),
         ("A", dt.date(2026, 1, 5), 0.1, 0.1, "HIGH_VOLATILITY", "x", "LOW"),
         ("B", dt.date(2026, 1, 5), 0.1, 0.1, "OTHER", "x", "low")],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ALERTS.fields),
    )
    report = quality.gold_report(ranking_rows, alert_rows).first()
    assert report["duplicated_ranks"] == 1 and report["invalid_rank_positions"] == 1
    assert report["null_ranking_symbol"] == 1 and report["null_ranking_score"] == 1
    assert report["duplicated_alerts"] == 1 and report["invalid_alert_types"] == 1 and report["invalid_severity"] == 1
    assert report["assets_with_alert"] == 2 and report["status"] == "WARNING"
    assert al.ALERT_TYPES == ("HIGH_VOLATILITY", "STRONG_NEGATIVE_RETURN", "STRONG_POSITIVE_RETURN")


def test_finish_stopped_run_stamps_original_start(spark, odd, scratch):
    lake = lk.Lake(scratch)
    export, watch = inputs.legacy(spark, odd), inputs.watchlist(spark, odd)
    started = dt.datetime(2026, 3, 13, 23, 0, 49)
    owed = watch.select("symbol").where(F.col("symbol").isNotNull()).distinct().limit(3)
    stored = jobs.finish_stopped_run(spark, lake, export, owed, started, AS_OF)
    assert stored.count() > 0
    assert {r[0] for r in stored.select("ingestion_timestamp").distinct().collect()} == {started}
    assert stored.select("symbol").distinct().join(owed, "symbol", "left_anti").count() == 0


def test_bronze_job_sets_aside_unparseable_dates(spark, odd, scratch):
    lake = lk.Lake(scratch)
    export, watch = inputs.legacy(spark, odd), inputs.watchlist(spark, odd)
    jobs.bronze_job(spark, lake, export, watch, AS_OF, RUN_TS)
    quarantined = spark.read.parquet(f"{scratch}/bronze/quarantine")
    assert quarantined.count() > 0
    assert quarantined.where(F.col("reason") != "unparseable date").count() == 0


def _made_up_provider(symbol, start, end):
    """A stand-in quote provider: invented bars, one failing and one empty symbol."""
    import pandas as pd

    if symbol == "FAIL":
        raise ConnectionError("provider unavailable")
    if symbol == "EMPTY":
        return pd.DataFrame()
    days = pd.date_range(end - dt.timedelta(days=9), end, freq="D", name="Date")
    columns = pd.MultiIndex.from_product([["Open", "High", "Low", "Close", " Adj Close ", "Volume"], [symbol]])
    values = [[10.0, 11.0, 9.0, 10.5, 10.4, 1000.0] for _ in days]
    frame = pd.DataFrame(values, index=days, columns=columns)
    frame.iloc[0, 3] = float("nan")
    return frame


def test_provider_fetch_skips_failures_and_normalises(spark, scratch):
    from marketlake.sources import provider

    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("FAIL",), ("EMPTY",), (None,)], "symbol string")
    bars, errors = provider.split_fetch(provider.fetch_from_provider(symbols, _made_up_provider, AS_OF, tasks=3))
    assert bars.count() == 20
    assert sorted(r.symbol for r in errors.collect()) == ["EMPTY", "FAIL"]
    assert bars.where(F.col("close").isNull()).count() == 2
    assert set(bars.columns) == set(BRONZE.fieldNames()) - {"ingestion_timestamp"}
    assert {r[0] for r in bars.select("adj_close").distinct().collect()} == {10.4}

    lake = lk.Lake(scratch)

    def fetch(watch, as_of):
        return provider.split_fetch(provider.fetch_from_provider(watch, _made_up_provider, as_of))[0]

    stored = jobs.bronze_job(spark, lake, None, symbols, AS_OF, RUN_TS, fetch=fetch)
    assert stored.count() == 20
    failing = spark.createDataFrame([("FAIL",), ("EMPTY",)], "symbol string")
    with pytest.raises(vendor.NoDataFetched):
        jobs.bronze_job(spark, lake, None, failing, AS_OF, RUN_TS, fetch=fetch)


def test_bronze_rerun_of_same_run_does_not_duplicate(spark, odd, scratch):
    lake = lk.Lake(scratch)
    export, watch = inputs.legacy(spark, odd), inputs.watchlist(spark, odd)
    first = jobs.bronze_job(spark, lake, export, watch, AS_OF, RUN_TS).count()
    again = jobs.bronze_job(spark, lake, export, watch, AS_OF, RUN_TS).count()
    assert first == again == lk.read_bronze_lake(spark, lake).count()


def test_rerun_after_a_partial_write_stores_the_full_batch(spark, tmp_path):
    """Bars made up for the test: one of four rows was stored before the first try stopped."""
    run_ts = dt.datetime(2026, 3, 6, 23, 0)
    lake = lk.Lake(str(tmp_path / "lake"))
    days = [(f"2026-03-0{d}", 10.0, 11.0, 9.0, 10.0 + d, 10.0, 100.0, "ABCD") for d in range(1, 5)]
    export = spark.createDataFrame(days, "date string, open double, high double, low double, close double, adj_close double, volume double, symbol string")
    watchlist = spark.createDataFrame([("ABCD", "US")], "symbol string, market string")
    full = jobs.bronze_job(spark, lk.Lake(str(tmp_path / "other")), export, watchlist, run_ts.date(), run_ts)
    lk.append_partition(full.limit(1).drop("ingestion_date"), lake.bronze, BRONZE, run_ts.date())
    for _ in range(2):
        stored = jobs.bronze_job(spark, lake, export, watchlist, run_ts.date(), run_ts)
        assert sorted(r["close"] for r in stored.collect()) == [11.0, 12.0, 13.0, 14.0]


def test_streamed_rows_do_not_hide_rows_of_jobs(spark, tmp_path):
    """Rows from a job before and after a stream are all readable."""
    lake = lk.Lake(str(tmp_path / "lake"))
    row = lambda symbol: spark.createDataFrame([(dt.date(2026, 3, 2), 10.0, symbol, dt.date(2026, 3, 6))], "date date, close double, symbol string, ingestion_date date")
    lk.append_partition(row("AAAA"), lake.bronze, BRONZE)
    row("BBBB").write.parquet(str(tmp_path / "arriving"))
    land_bronze(read_bronze_stream(spark, str(tmp_path / "arriving")), lake, str(tmp_path / "checkpoint")).awaitTermination()
    lk.append_partition(row("CCCC"), lake.bronze, BRONZE)
    assert sorted(r["symbol"] for r in lk.read_bronze_lake(spark, lake).collect()) == ["AAAA", "BBBB", "CCCC"]


def test_rerun_on_the_same_date_replaces_snapshot_ranking_and_alerts(spark, scratch):
    """Bars made up for the test: a volatile series whose closes are corrected to a calm one before the rerun."""
    lake = lk.Lake(scratch)
    schema = "symbol string, date date, close double, volume bigint, ingestion_timestamp timestamp"

    def run(closes):
        rows = [("A", dt.date(2026, 1, d), close, 10, dt.datetime(2026, 1, 20, 23)) for d, close in enumerate(closes, start=1)]
        snapshot = jobs.silver_job(spark, lake, RUN_TS, bronze=spark.createDataFrame(rows, schema))
        ranked = jobs.gold_job(spark, lake, RUN_TS)
        return [r["close"] for r in snapshot.collect()], ranked.count(), lk.read_alerts_lake(spark, lake).count()

    assert run([8.0, 10.0] * 5) == ([10.0], 1, 1)
    assert run([9.0] * 10) == ([9.0], 1, 0)
    assert lk.read_silver_lake(spark, lake).count() == 1


def test_snapshot_is_stored_although_its_report_cannot_be(spark, tmp_path):
    """A bar made up for the test; a file lies where the reports' folder should be."""
    (tmp_path / "silver").mkdir()
    (tmp_path / "silver" / "validation").write_text("in the way")
    bars = spark.createDataFrame([("A", dt.date(2026, 1, 5), 10.0, 1, dt.datetime(2026, 1, 5, 23))], "symbol string, date date, close double, volume bigint, ingestion_timestamp timestamp")
    assert jobs.silver_job(spark, lk.Lake(str(tmp_path)), RUN_TS, bronze=bars).count() == 1
