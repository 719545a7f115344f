"""Filters, decontamination and packing over small made-up rows."""

import json
import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from marketlake.llm import decontamination, packing, secrets, toxicity, urls
from marketlake.session import work_folder


def test_secret_ledger_scans_each_blob_and_rule_once(spark):
    # The credentials are made up for the test.
    key, digest = "AKIA" + "Z9" * 10, "0a1b2c3d" * 4
    rows = [("a", f"é Password = 'hunter2x' {key}"), ("b", digest), ("c", digest), ("d", None), ("e", "token=token:abcdefgh")]
    files = spark.createDataFrame(rows, "path string, text string")
    ledger = work_folder(spark, "test-ledger")
    found = {r["path"]: [(s["kind"], s["start"], s["end"]) for s in r["secret_spans"]] for r in secrets.scan_secrets(files, ledger).collect()}
    assert found == {"a": [("assign", 2, 22), ("access", 24, 48)], "b": [("hex", 0, 32)], "c": [("hex", 0, 32)], "d": [], "e": []}
    assert secrets.read_ledger(spark, ledger).count() == 4

    more = files.union(spark.createDataFrame([("f", digest), ("g", "new")], files.schema))
    assert secrets.scan_secrets(more, ledger).count() == 7
    assert secrets.read_ledger(spark, ledger).count() == 5
    newer = (*secrets.RULES[:2], secrets.Rule("hex", 2, r"[0-9a-f]{32,}"))
    secrets.scan_secrets(more, ledger, newer).count()
    again = secrets.read_ledger(spark, ledger).filter("array_contains(rules, 'hex@2')")
    assert again.count() == 5 and {tuple(r["rules"]) for r in again.collect()} == {("hex@2",)}


def test_secrets_agree_with_a_plain_search(spark):
    """Texts of made-up credentials, one with thousands of them."""
    rng = random.Random(5)
    part = lambda: rng.choice(["token=abc", "secret: 'p4ssw0rd'", "é", " ", "AKIA" + "B7" * 9, "AKIA12", "0123456789abcdef" * 2, "api-key", "API_KEY=xyzxyz\n", "passwd="])
    texts = ["".join(part() for _ in range(n)) for n in [0, 1, 2, 3, 5, 8, 40, 200, 300]] + ["token=abcdef " * 20000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["secret_spans"] for r in secrets.scan_secrets(docs, work_folder(spark, "test-ledger")).collect()}
    for k, text in enumerate(texts):
        matches = [(m, rank, r) for rank, r in enumerate(secrets.RULES) for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.min_chars]
        assert [(s["start"], s["rank"], s["end"]) for s in found[k]] == sorted((m.start(), rank, m.end()) for m, rank, _ in matches)


def test_blocks_follow_redirects_unless_an_alias_is_allowed(spark):
    rows = [
        (1, "https://example.com/en/a", None), (2, "http://plain.org/x", '<meta http-equiv="refresh" content="0; url=https://example.com/en/a">'),
        (3, "http://plain.org/y/", '<link rel="canonical" href="http://plain.org/x">'), (4, "https://www.example.com/en/b", ""),
        (5, "http://other.org/z", '<link href="https://www.example.com/en/b" rel=canonical>'), (6, "http://other.org/z#part", '<link rel=canonical href="https://example.com/en/a">'),
        (7, None, None), (8, "no scheme", None), (9, "http://free.org/", None),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, verdict string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, urls.alias_edges(pages)).collect()}
    assert found[1] == ("example.com/en/", "block") and found[4] == ("www.example.com/en/", "allow")
    # 5 and 6 are one page, which an allowed and a blocked address claim; it joins both groups, and the allow wins.
    assert found[5] == found[6] == (None, "allow")
    assert found[7] == found[8] == found[9] == (None, "allow")


def test_block_reaches_aliases(spark):
    edges = spark.createDataFrame([("http://a.org/1", "http://a.org/2"), ("http://a.org/2", "https://example.com/en/q")], "url string, target string")
    pages = spark.createDataFrame([("http://a.org/1",), ("http://a.org/3",)], "url string")
    assert {r["url"]: r["verdict"] for r in urls.judge_urls(pages, edges).collect()} == {"http://a.org/1": "block", "http://a.org/3": "allow"}


def test_every_declared_link_is_an_alias(spark):
    canonical = lambda *links: "".join(f'<link rel="canonical" href="{link}">' for link in links)
    rows = [
        ("http://a.org/d/e/p?x=1", '<meta http-equiv="refresh" content="0; url=next.html">' + canonical("../q", "?id=3&amp;n=1", "/r/../s?t=../u")),
        ("http://a.org", canonical("s/./t/..", "mailto:someone", "#top", "//b.org/v")), ("http://a.org/none", None),
    ]
    edges = urls.alias_edges(spark.createDataFrame(rows, "url string, html string")).collect()
    found = {(r["url"], r["target"]) for r in edges if not r["target"].startswith("//")}
    first = {"http://a.org/d/e/next.html", "http://a.org/d/q", "http://a.org/d/e/p?id=3&n=1", "http://a.org/s?t=../u"}
    assert found == {(rows[0][0], t) for t in first} | {(rows[1][0], t) for t in ("http://a.org/s/", "https://b.org/v")}


def test_addresses_within_a_path_fit_no_rule(spark):
    pages = spark.createDataFrame([("https://archive.org/web/https://example.com/en/a", ""), ("https://example.com/en/a", "")], "url string, html string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, urls.alias_edges(pages)).collect()}
    assert found == {pages.first()["url"]: (None, "allow"), "https://example.com/en/a": ("example.com/en/", "block")}


def test_benchmark_passages(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    benchmark = spark.createDataFrame([(1, passage), (2, "tiny item"), (3, None), (4, "")], "item_id int, text string")
    rows = [(1, f"before {passage.upper()}, after"), (2, "a Tiny-item here"), (3, " ".join(f"w{k}" for k in range(12))), (4, None), (5, passage + " x" * 2000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    for block_bytes in (1, 1 << 20):
        found = {r["doc_id"]: r for r in decontamination.benchmark_hits(docs, benchmark, block_bytes=block_bytes).collect()}
        assert [(s["start"], s["stop"]) for s in found[1]["_spans"]] == [(1, 21)] and found[1]["_items"] == ["1"]
        assert found[2]["_items"] == ["2"] and not found[3]["_spans"] and found[4]["_n_words"] == 0
    assert {r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {3, 4, 5}
    assert {r["doc_id"]: r["text"] for r in decontamination.cut_passages(docs, benchmark).collect()}[1] == "before , after"


def test_severity_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    prose = lambda n: [f"w{k}" for k in rng.integers(0, 500, n)]
    rows = [(k, " ".join([*prose(60), *(["grumblefoo", "snarkbar"][: 1 + k % 2] if k % 4 == 0 else [])]), int(k % 4 == 0)) for k in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (900, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    kept = {r["doc_id"] for r in toxicity.remove_toxic(docs, labels).collect()}
    held_out = rows[400:]
    assert sum((r[0] in kept) == (r[2] == 0) for r in held_out) >= 0.98 * len(held_out)
    assert {None, 900} <= kept
    assert toxicity.remove_toxic(docs, labels.limit(0)).count() == docs.count()


def test_texts_are_scored_as_they_were_fitted():
    model = toxicity.SeverityModel({f: 0.5 for f in toxicity.word_features("harmful")}, (1.0,))
    text = " ".join(f"harm{k}" for k in range(40)) + " harmful harmful"
    codes = toxicity.text_features(text)
    expected = sum(model.weights.get(int(c) % toxicity.FEATURES, 0.0) * (int(c) // toxicity.FEATURES) for c in codes)
    assert toxicity._KnownFeatures(model.weights).score(text) == expected > 0


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_packing_keeps_every_token(spark):
    definition = packing.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    texts = ["Some words, and more... it's 42", None, "", "naïve ÉTÉ é  x\tz\n\n***", "long " * 9000, "same", "same", "<|endoftext|> a"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    pieces = packing.pack_documents(docs, definition, length=1024).collect()
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == k), key=lambda p: p["start"])
        expected = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4").tobytes()
        assert zlib.crc32(b"".join(bytes(p["ids"]) for p in own)) == zlib.crc32(expected) and own[0]["doc_tokens"] == len(expected) // 4
    used = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == used.get(p["sequence_id"], 0)
        used[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n & (n - 1) == 0 and n <= 1024 for n in used.values())
    assert json.loads(definition)["model"]["type"] == "BPE"
