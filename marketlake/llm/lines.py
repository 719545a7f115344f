"""Removal of boilerplate lines by recurring templates.

Every line is parsed by a tree of fixed depth: its number of words, its first
words, and then the rest in four parts. Words with digits are variable fields.
In a line of eight words or more, one of the four parts may vary as well, so
"Posted by Anna in Sports" and the same line with another name are one template.
A template that recurs in enough documents is boilerplate, and its lines are
dropped everywhere.

Copies of one document repeat all of its lines, which makes none of them
boilerplate. So near-copies count as one document, and their lines stay for
document deduplication to decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.storage import order_id, put_back, set_aside, stored, text_key

MIN_DOCUMENTS = 10
LEADING = 2
PARTS = 4
MIN_WORDS_TO_VARY = 8
SHINGLE_WORDS = 5
SKETCH = 64
SKETCH_KEYS = 8
ALIKE = 0.8


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def template_keys(line: Column) -> Column:
    """Keys of the templates that a line fits: one, or five where a part may vary; none for a blank line."""
    words = F.split(F.regexp_replace(F.trim(F.regexp_replace(line, r"\s+", " ")), r"[^ ]*[0-9][^ ]*", "<*>"), " ")

    def keys(w: Column) -> Column:
        count = F.size(w)
        step = F.ceil((count - LEADING) / PARTS).cast("int")
        lead = F.xxhash64(count, F.slice(w, 1, LEADING))
        parts = F.transform(
            F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.xxhash64(F.slice(w, i * step + (LEADING + 1), step))
        )
        # Position 0 leaves no part out, 1 to 4 leave that part out.
        varied = lambda p: F.transform(
            F.sequence(F.lit(0), F.lit(PARTS)),
            lambda out: F.xxhash64(p["lead"], out, F.transform(p["parts"], lambda x, i: F.when(i + 1 != out, x))),
        )
        long = F.transform(F.array(F.struct(lead.alias("lead"), parts.alias("parts"))), varied)[0]
        return F.when(count >= MIN_WORDS_TO_VARY, long).otherwise(F.array(F.xxhash64(count, w)))

    return F.when(F.trim(line) == "", F.array().cast("array<bigint>")).otherwise(F.transform(F.array(words), keys)[0])


def text_sketch(text: Column) -> Column:
    """The smallest hashes of the text's word shingles, sorted: a fair sample that similar texts share."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")

    def shingles(w: Column) -> Column:
        # Words past the end are null and don't count, so a short text is one shingle.
        hashes = F.transform(w, lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]))
        return F.slice(hashes, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1)))

    return F.slice(F.sort_array(F.array_distinct(F.transform(F.array(words), shingles)[0])), 1, SKETCH)


def copied_documents(sketches: DataFrame) -> DataFrame:
    """(_text, document) of every distinct text in ``sketches`` (_text, sketch); near-copies have the same ``document``.

    Texts that share one of their smallest hashes are compared with the first of
    them. They are near-copies if their sketches put the Jaccard similarity of
    their shingles at ``ALIKE`` or more; for texts of few shingles that is exact.
    """
    sketches = stored(sketches.groupBy("_text").agg(F.first("sketch").alias("sketch")), "text-sketches")
    keys = sketches.select("_text", F.explode(F.slice("sketch", 1, SKETCH_KEYS)).alias("key"))
    hubs = keys.groupBy(F.col("key").alias("_shared")).agg(F.min("_text").alias("hub"))
    pairs = keys.join(stored(hubs, "sketch-hubs"), F.col("key") == F.col("_shared")).filter("_text <> hub").select("_text", "hub").distinct()
    others = sketches.select(F.col("_text").alias("_hub"), F.col("sketch").alias("other"))
    pairs = stored(pairs, "sketch-pairs").join(sketches, "_text").join(others, F.col("hub") == F.col("_hub"))
    sample = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    common = F.array_intersect(F.array_intersect("sketch", "other"), sample)
    groups = connected_components(pairs.filter(F.size(common) >= ALIKE * F.size(sample)), "_text", "hub")
    found = sketches.select("_text").join(groups, F.col("_text") == F.col("node"), "left")
    return stored(found.select("_text", F.coalesce("component", "_text").alias("document")), "copied-texts")


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(_id, _key, at, template) of the lines of ``docs`` whose template recurs in at least ``min_documents`` documents.

    Near-copies of one document count as one. ``_id`` and ``_key`` name the row
    (see ``storage``), ``at`` is the line's place in it.
    """
    keys = F.transform(text_lines(F.col("text")), template_keys)
    # Read more than once: to count the templates, to find the lines of the frequent ones, and to
    # compare their documents. Sketches are made here, so that they are shuffled and not the texts.
    keyed = docs.select(order_id().alias("_id"), text_key().alias("_key"), keys.alias("keys"), text_sketch(F.col("text")).alias("sketch"))
    keyed = stored(keyed, "line-keys")
    counts = keyed.select(F.explode(F.array_distinct(F.flatten("keys"))).alias("template")).groupBy("template").agg(F.count("*").alias("rows"))
    # Rows are no fewer than documents, so only these templates can recur often enough.
    frequent = stored(counts.filter(F.col("rows") >= min_documents).select(F.col("template").alias("_template")), "frequent-templates")
    lines = keyed.select("_id", "_key", F.posexplode("keys").alias("at", "keys"))
    lines = lines.select("_id", "_key", "at", F.explode("keys").alias("template"))
    found = stored(lines.join(frequent, F.col("template") == F.col("_template")).drop("_template"), "frequent-lines")

    holders = stored(found.select(F.col("_key").alias("_holder")).distinct(), "line-holders")
    sketches = keyed.select(F.col("_key").alias("_text"), "sketch").join(holders, F.col("_text") == F.col("_holder"), "left_semi")
    held = found.select("template", "_key").distinct().join(copied_documents(sketches), F.col("_key") == F.col("_text"))
    documents = held.select("template", "document").distinct().groupBy("template").agg(F.count("*").alias("documents"))
    recurring = documents.filter(F.col("documents") >= min_documents).select(F.col("template").alias("_template"))
    return found.join(stored(recurring, "line-templates"), F.col("template") == F.col("_template"), "left_semi")


def _cleaned(docs: DataFrame, min_documents: int) -> DataFrame:
    """Every row of ``docs``, set aside (see ``storage``), with its text cleaned and ``_n_lines`` and ``_n_dropped``."""
    found = recurring_lines(docs, min_documents)
    drops = stored(
        found.groupBy(F.col("_id").alias("_drop_id"), F.col("_key").alias("_drop_key")).agg(F.collect_set("at").alias("_drops")), "line-drops"
    )
    rows = set_aside(docs, "doc_id", "text").withColumns({"_id": order_id(), "_key": text_key()})
    joined = rows.join(drops, (F.col("_id") == F.col("_drop_id")) & (F.col("_key") == F.col("_drop_key")), "left")
    all_lines = text_lines(F.col("text"))
    places = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_drops")
    kept = F.transform(F.array(all_lines), lambda lines: F.array_join(F.transform(places(lines), lambda i: F.get(lines, i)), "\n"))[0]
    boilerplate = F.col("_drops").isNotNull()
    return joined.withColumns({
        "text": F.when(boilerplate, kept).otherwise(F.col("text")),
        "_n_lines": F.coalesce(F.size(all_lines), F.lit(0)).cast("bigint"),
        "_n_dropped": F.when(boilerplate, F.size("_drops")).otherwise(0).cast("bigint"),
    })


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``.

    Every row is returned once, and its other columns are unchanged. A null text
    stays null; a text of nothing but boilerplate becomes empty. Lines that stay
    keep their order and their blanks.
    """
    cleaned = _cleaned(docs, min_documents)
    return cleaned.select(*put_back(cleaned, docs.columns, "doc_id", "text"))


def count_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) of every row of ``docs``, cleaned as above; a null text has no lines."""
    return _cleaned(docs, min_documents).select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), "text")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without boilerplate lines: doc_id, n_lines, n_dropped, text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_recurring_lines(docs)
