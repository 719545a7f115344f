"""Duplicate removal against brute force, over small texts that the tests build, odd rows included."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.llm import components, decontamination, embeddings, jaccard, lines, passages, substrings, toxicity
from marketlake.llm.storage import stored
from marketlake.llm.suffixes import suffix_order

SCHEMA = "doc_id bigint, text string, _n_lines string, severity string"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, shared passages, and null, empty, short, long and repeated rows."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("ab") * rng.randint(1, 3) + str(rng.randint(0, 400)) for _ in range(n))
    base, passage = prose(120), prose(40)
    near = base.split()
    near[60] = "changed"
    rows = [(k, prose(80)) for k in range(10, 20)]
    rows += [(1, base), (2, base), (3, " ".join(near)), (4, prose(30) + " " + passage), (5, passage + "\n" + prose(30)), (6, "é" * 60)]
    rows += [(7, None), (8, ""), (9, "one"), (20, "one"), (21, "is it. " * 300), (22, "is it. " * 300), (None, base), (4, prose(60)), (1, base), (23, prose(5000))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


def earlier_windows(texts, split, width):
    first = {}
    for i, t in texts:
        s = split(t or "")
        for j in range(len(s) - width + 1):
            key = tuple(s[j : j + width])
            first[key] = min(first.get(key, 1 << 62), 1 << 62 if i is None else i)
    for i, t in texts:
        s, gone = split(t or ""), set()
        for j in range(len(s) - width + 1):
            if first[tuple(s[j : j + width])] < (1 << 62 if i is None else i):
                gone.update(range(j, j + width))
        yield i, s, gone


def same(rows, expected):
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, rows)) == sorted(map(key, expected))


def test_repeated_passages(docs, texts):
    expected = [
        (i, len(s), len(gone), " ".join(w for k, w in enumerate(s) if k not in gone)) for i, s, gone in earlier_windows(texts, str.split, 13)
    ]
    same(passages.remove_repeated_passages(docs).collect(), expected)


def test_repeated_strings(docs, texts):
    expected = [
        (i, len(s), len(gone), bytes(b for k, b in enumerate(s) if k not in gone)) for i, s, gone in earlier_windows(texts, str.encode, 50)
    ]
    found = substrings.remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    same([(*r[:3], bytes(r[3])) for r in found], expected)


@pytest.mark.parametrize("text", [b"banana" * 30, b"a" * 400, b"", b"x", bytes(random.Random(1).choices(b"abc", k=3000))])
def test_suffixes_sorted_with_a_queue_on_disk(text):
    order = suffix_order(np.frombuffer(text, np.uint8), depth=50, memory=500).tolist()
    assert sorted(order) == list(range(len(text)))
    found = [text[i : i + 50] for i in order]
    assert found == sorted(found)


@given(st.one_of(st.binary(max_size=400), st.lists(st.sampled_from(b"ab "), max_size=400).map(bytes)))
def test_every_string_has_an_anchor(text):
    places, hashes = substrings.anchors(np.frombuffer(text, np.uint8))
    first, last = substrings.anchored_strings(places, hashes, len(text))
    starts = {at for a, b in zip(first.tolist(), last.tolist(), strict=True) for at in range(a, b + 1)}
    assert starts == set(range(len(text) - substrings.LENGTH + 1))


def test_surroundings_are_packed_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(substrings, "FLUSH_BYTES", 1 << 20)
    text = np.random.default_rng(5).integers(97, 123, 2000, dtype=np.uint8).tobytes().decode()
    marks = substrings.anchors(np.frombuffer(text.encode(), np.uint8))[1].tobytes()
    count = 3000
    batch = pa.RecordBatch.from_pydict({"_id": range(count), "_key": [1] * count, "text": [text] * count, "marks": [marks] * count})
    tracemalloc.start()
    rows = sum(len(np.frombuffer(b["ids"][0].as_py(), np.int64)) for b in substrings.surroundings([batch], 200))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows % count == 0 and rows > 50 * count
    assert peak < 20 << 20


@pytest.mark.parametrize("tile_sets", [2, 4000])
def test_similarity_groups(docs, texts, monkeypatch, tile_sets):
    monkeypatch.setattr(jaccard, "TILE_SETS", tile_sets)
    last = jaccard.LAST_ID
    sets = []
    for i, t in texts:
        words = (t or "").lower().split()
        size = min(3, len(words))
        sets.append((last if i is None else i, frozenset(tuple(words[j : j + size]) for j in range(len(words) - size + 1)) if words else frozenset()))
    group = [i for i, _ in sets]
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 10 * len(x & y) >= 9 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard.similarity_groups(docs, words=3, threshold=0.9).select("_id", "n_shingles", "component_id")
    same(found.collect(), [(i, len(x), None if g == last else g) for (i, x), g in zip(sets, group, strict=True)])


def test_a_common_phrase_makes_no_candidates():
    numbers = np.random.default_rng(3)
    draw = lambda count: numbers.integers(0, 1 << 63, count, dtype=np.uint64)
    phrase = draw(20)
    keys = [np.unique(jaccard.part_keys(np.unique(np.concatenate((phrase, draw(300)))), 0.8)) for _ in range(500)]
    _, holders = np.unique(np.concatenate(keys), return_counts=True)
    assert holders.max() == 1


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("size", [1, 2, 5, 9, 20, 57, 300])
def test_similar_sets_are_candidates(threshold, size):
    numbers = np.random.default_rng(size)
    for _ in range(100):
        both = numbers.permutation(np.unique(numbers.integers(0, 1 << 63, size, dtype=np.uint64)))
        part = both[: int(np.ceil(threshold * size))]
        shared = np.intersect1d(jaccard.part_keys(np.sort(both), threshold), jaccard.part_keys(np.sort(part), threshold))
        assert len(shared)


def test_one_document_of_each_group_stays(docs):
    kept = [r["doc_id"] for r in jaccard.keep_first(docs).collect()]
    assert kept.count(1) == 1
    assert not {2, 3, 20, 22, None} & set(kept)
    assert {4, 5, 7, 8, 9, 21, 23} <= set(kept)


def test_unlike_documents_stay_whatever_their_ids(spark):
    unlike = [f"{w}one {w}two {w}three {w}four {w}five {w}six" for w in "abcdef"]
    rows = [(None, unlike[0]), (None, unlike[1]), (None, unlike[1]), (5, unlike[2]), (5, unlike[3]), (5, unlike[4]), (6, unlike[4]), (3, unlike[5])]
    rows += [(None, None), (None, ""), (None, " \n"), (5, None), (5, None)]
    kept = jaccard.keep_first(spark.createDataFrame(rows, "doc_id bigint, text string"))
    same(kept.collect(), rows[:2] + rows[3:6] + rows[7:])


def test_recurring_lines_go_but_copies_stay(spark):
    body = lambda k: " ".join(f"word{chr(97 + k)}{chr(97 + j)}" for j in range(20))
    rows = [(k, f"Posted on 2024-01-{k:02d} by the web team today\n{body(k)}\n") for k in range(12)]
    rows += [(100 + k, f"{body(20)}\n{body(21)}") for k in range(12)] + [(200, None), (201, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, _id string")
    assert {r["_id"] for r in lines.drop_recurring_lines(docs).collect()} == {"x"}
    found = {r["doc_id"]: r for r in lines.count_recurring_lines(docs).collect()}
    assert len(found) == len(rows)
    assert found[3]["text"] == f"{body(3)}\n" and found[3]["n_dropped"] == 1
    assert found[105]["text"] == rows[17][1]
    assert found[200]["text"] is None and found[201]["text"] == ""


def test_short_pages_lose_their_recurring_lines_and_near_copies_keep_theirs(spark):
    line = "Read more about this and other news on our pages"
    unlike = lambda k, n: " ".join(f"w{chr(97 + k)}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(n))
    rows = [(k, f"{line}\n{unlike(k, 7)}") for k in range(12)] + [(50, line)]
    copied = [unlike(20 + k, 25) for k in range(4)]
    rows += [(100 + k, "\n".join([*copied, f"edit{chr(97 + k)}"])) for k in range(12)]
    found = {r["doc_id"]: r for r in lines.count_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [found[k]["text"] for k in range(12)] == [unlike(k, 7) for k in range(12)]
    assert found[50]["text"] == "" and found[50]["n_dropped"] == 1
    assert all(found[i]["text"] == t and found[i]["n_dropped"] == 0 for i, t in rows[13:])


@pytest.mark.parametrize("tile_vectors", [8, 1500])
def test_vectors_link_by_cosine_within_a_label(spark, monkeypatch, tile_vectors):
    monkeypatch.setattr(embeddings, "TILE_VECTORS", tile_vectors)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    vectors = [(k, (centres[k % 12] + rng.standard_normal(16) * 0.12).tolist(), k % 2) for k in range(120)]
    vectors += [(200, vectors[0][1], 0), (201, vectors[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [1.0], 0), (None, vectors[0][1], 0)]
    rows = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in embeddings.link_vectors(rows).collect()}
    sound = [v for v in vectors if v[2] is not None and v[1] and len(v[1]) == 16 and np.isfinite(v[1]).all() and any(v[1])]
    unit = np.array([v[1] for v in sound]) / np.linalg.norm([v[1] for v in sound], axis=1, keepdims=True)
    label = np.array([v[2] for v in sound])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    assert all(found[v[0]]["n_links"] <= n for v, n in zip(sound, links, strict=True))
    reached = sum(found[v[0]]["n_links"] for v in sound)
    assert 0.9 * links.sum() <= reached <= links.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (201, 202, 203, 204, 205))
    assert found[200]["component_id"] == 0 and found[None]["component_id"] == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard.keep_first(docs).count() == 0
    assert lines.drop_recurring_lines(docs).count() == 0
    assert passages.remove_repeated_passages(docs).count() == 0
    assert substrings.remove_repeated_strings(docs).count() == 0
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def test_components_of_a_long_chain_in_few_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    edges = [(k, k + 1) for k in range(1000)] + [(k, 5000) for k in range(2000, 2100)] + [(7000, 7000), (None, 1), (3, 2), (3, 2)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect())
    assert found == {k: 0 for k in range(1001)} | {k: 2000 for k in [*range(2000, 2100), 5000]}
    assert len(written) < 30


def test_columns_named_like_internal_ones_keep_their_values(spark):
    """Made-up rows with every name that an operator adds."""
    names = ["_id", "_key", "_drops", "_n_lines", "_n_dropped", "_spans", "_items", "_n_words", "severity", "_severity", "_others", "_drop_id", "row", "a.b"]
    unlike = lambda k: " ".join(f"w{chr(97 + k)}{chr(97 + j)}" for j in range(20))
    rows = [(k, f"Posted by the web team at {k}:00 today\n{unlike(k)}", *[f"{n}{k}" for n in names]) for k in range(12)]
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), *[StructField(n, StringType()) for n in names]])
    docs = spark.createDataFrame(rows, schema)
    labels, benchmark = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int"), spark.createDataFrame([(1, "other")], "item_id int, text string")
    results = [
        toxicity.remove_toxic(docs, labels), lines.drop_recurring_lines(docs), jaccard.keep_first(docs),
        decontamination.remove_contaminated(docs, benchmark), decontamination.cut_passages(docs, benchmark),
    ]
    for found in results:
        assert found.columns == docs.columns
        assert sorted((r[0], *r[2:]) for r in found.collect()) == [(r[0], *r[2:]) for r in rows]
