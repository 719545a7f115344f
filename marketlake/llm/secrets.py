"""Secret scan over a ledger of content-addressed text versions.

Every historical version of a file is a *blob*, named by the SHA-256 of its
text. The ledger records which rule versions have been run over which blobs,
with the spans found. A scan runs only the (blob, rule version) pairs that the
ledger lacks, appends them, and joins the findings back to every path that
holds the blob. Copies are therefore scanned once, a rerun scans nothing, and a
new rule version rescans only that rule.

A null text is the empty text. Repeated rows are kept, each with its findings.
Blobs are never joined with each other, so a text held by a third of all paths
costs one scan and one skew-splittable join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import put_back, set_aside
from marketlake.session import work_folder
from marketlake.sources.fs import exists


@dataclass(frozen=True)
class Rule:
    """Non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


# A name that announces a credential, an access-key id, and a long hexadecimal run.
RULES = (
    Rule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)

SPAN = "struct<start:int,rank:int,rule:string,kind:string,end:int>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, spans array<{SPAN}>"


def blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def running_sums(values: Column) -> Column:
    """Sums of an array's items up to each of them.

    Every step adds the sum that ends 1, 2, 4, ... items before. No array grows
    within the fold, so the time for many items stays close to linear.
    """
    distances = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    add = lambda sums, far: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - far), F.lit(0)))
    return F.aggregate(distances, values, add)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule in code points, end exclusive.

    Splitting at the pattern gives the gaps between its matches; gap and match
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )

    def located(parts: Column) -> Column:
        ends = running_sums(F.transform(parts, lambda x: x["gap"] + F.coalesce(x["match"], F.lit(0))))
        placed = F.filter(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda x: x["part"]["value"] >= rule.min_chars)
        return F.transform(placed, lambda x: F.struct(
            (x["end"] - x["part"]["match"]).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.id).alias("rule"),
            F.lit(rule.kind).alias("kind"), x["end"].alias("end"),
        ))

    spans = F.transform(F.array(parts), located)[0]
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def scan_new_blobs(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Run every rule version over every blob that has not had it, and append the result to ``ledger``."""
    spark = versions.sparkSession
    wanted = F.array(*[F.lit(r.id) for r in rules])
    blobs = versions.select(F.coalesce("text", F.lit("")).alias("text")).select(blob_id(F.col("text")).alias("blob"), "text")
    if exists(spark, ledger):
        done = (
            read_ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        )
        blobs = blobs.join(done, "blob", "left").withColumn("todo", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
        blobs = blobs.filter(F.size("todo") > 0)
    else:
        blobs = blobs.withColumn("todo", wanted)
    once = blobs.groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo"))
    none = F.array().cast(f"array<{SPAN}>")
    found = F.concat(*[
        F.when(F.array_contains("todo", r.id), rule_spans(F.col("text"), r, rank)).otherwise(none) for rank, r in enumerate(rules)
    ])
    once.select("blob", F.col("todo").alias("rules"), found.alias("spans")).write.mode("append").parquet(ledger)


def findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each blob with spans of the given rule versions: blob, spans by start and then by rule order."""
    current = F.filter("spans", lambda s: s["rule"].isin([r.id for r in rules]))
    return (
        read_ledger(spark, ledger)
        .select("blob", current.alias("spans"))
        .filter(F.size("spans") > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    )


def scan_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring ``ledger`` up to date and return every row of ``versions`` with its ``secret_spans``.

    ``versions`` holds a ``text`` and any columns that name its path; they are
    returned unchanged, but for an earlier ``secret_spans``, which is replaced.
    Spans are empty where nothing is found.
    """
    spark = versions.sparkSession
    scan_new_blobs(versions, ledger, rules)
    found = work_folder(spark, "secret-findings")
    findings(spark, ledger, rules).write.parquet(found)
    found = spark.read.schema(f"blob binary, spans array<{SPAN}>").parquet(found).toDF("_blob", "secret_spans")
    paths = set_aside(versions, "text").withColumn("_path_blob", blob_id(F.coalesce("text", F.lit(""))))
    joined = paths.join(found, F.col("_path_blob") == F.col("_blob"), "left")
    spans = F.coalesce("secret_spans", F.array().cast(f"array<{SPAN}>"))
    columns = [c for c in versions.columns if c != "secret_spans"]
    return joined.select(*put_back(joined, columns, "text"), spans.alias("secret_spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of them.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scanned = scan_secrets(documents, work_folder(spark, "secret-ledger")).select("doc_id", "secret_spans")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("bigint")
    return scanned.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
        F.sha2(span_text(F.col("secret_spans")), 256).alias("base_sha256"),
        span_text(F.col("secret_spans")).alias("spans"),
    )
