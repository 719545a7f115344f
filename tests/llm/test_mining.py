"""License notices, spelling variants and collocations against brute force over small texts, odd rows included."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import collocations, licenses, spelling

# Clashing names that a caller's table may carry besides doc_id and text.
SCHEMA = "doc_id bigint, text string, lang string, word string, n bigint, found string, block bigint"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", 1, "y", 2) for i, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with null, empty, long, repeated and tied rows."""
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma", "delta", "of", "the", "é", "MIT", "License", "cc-by", "10"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "; "]) for _ in range(n))
    out = [(i, text(rng.randint(1, 60)), rng.choice(["en", "de", None, "und", "a b"])) for i in range(60)]
    return out + [(100, None, "en"), (101, "", "en"), (102, " .,\n ", None), (103, text(3000), "en"), out[0], out[0]]


def brute_collocations(rows, longest, min_count, top):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    found = {}
    for (lang, phrase), a in frequent.items():
        parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        around = [n for (other, p), n in frequent.items() if other == lang and len(p) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(p)} "]
        if not any(100 * n >= 50 * a for n in around):
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted(
        (lang, i, p.decode(), -a, left, right, totals[lang], -score)
        for lang, best in found.items()
        for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)
    )


@pytest.mark.parametrize("longest, min_count, block_words", [(3, 10, 1_000_000), (3, 2, 200), (4, 3, 500)])
def test_collocations(spark, rows, longest, min_count, block_words):
    found = collocations.collocations(table(spark, rows), longest, min_count, top=50, block_words=block_words)
    assert sorted(tuple(r) for r in found.collect()) == brute_collocations(rows, longest, min_count, 50)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(table(spark, [])).collect() == []
    assert collocations.collocations(table(spark, [(1, None, "en"), (2, "", None)])).collect() == []


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("seed", range(20))
def test_near_pairs(seed):
    rng = random.Random(seed)
    words = list({"".join(rng.choice("abéèà") for _ in range(rng.randint(1, 7))) for _ in range(120)})
    home = np.array([rng.random() < 0.6 for _ in words])
    found = sorted(tuple(sorted(pair)) for pair in zip(*(side.tolist() for side in spelling.near_pairs(words, home))))
    assert found == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if (home[i] or home[j]) and one_edit(words[i], words[j])]


def test_words_dealt_to_many_parts_meet_once(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("abcdéö") for _ in range(rng.randint(6, 8))): rng.randint(5, 9) for _ in range(1500)}
    found = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3), part_words=100)
    expected = []
    for word in counts:
        near = [(-counts[w], w) for w in counts if abs(len(w) - len(word)) < 2 and one_edit(word, w)]
        if near:
            expected.append((word, len(near), (-min(near)[0], min(near)[1])))
    assert sorted((r[0], r[1], tuple(r[2])) for r in found.collect()) == sorted(expected)


def test_word_forms(spark):
    texts = {"Colour": 200, "color": 9, "colouur": 30, "colouuur": 5, "colouurs": 4, "kolour": 30, "straße1": 0, "Bücher": 25, "buecher": 5, "bucher": 5}
    rows = [(1, " ".join(f"{w}," for w, n in texts.items() for _ in range(n)), None), (2, None, None), (3, "", None)]
    found = {r["word"]: tuple(r)[1:] for r in spelling.word_forms(table(spark, rows)).collect()}
    assert found == {
        "colour": (None, "colour", 200, 2, None),
        "colouur": ("colour", "colour", 30, 2, 200),
        "colouuur": ("colouur", "colour", 5, 1, 30),
        "kolour": ("colour", "colour", 30, 1, 200),
        "bücher": (None, "bücher", 25, 1, None),
        "bucher": ("bücher", "bücher", 5, 2, 25),
        "buecher": (None, "buecher", 5, 1, None),
    }
    assert spelling.word_forms(table(spark, [])).collect() == []


def test_license_names(spark, rows):
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rows = rows + [(200, "The MIT License. mit-license CC-BY cc by; GNU General  Public\nLicense", None), (201, "apache licenseé", None)]
    expected = []
    for i, text, _ in rows:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for name, label in names.items() for at in range(len(words)) if words[at : at + len(name.split())] == name.split()]
        starts = [at for at, _ in places]
        expected.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = licenses.license_labels(table(spark, rows)).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in found))) == sorted(map(str, expected))
    assert all(set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} and 0 <= r["score"] <= 1 for r in found)
    assert licenses.license_labels(table(spark, [])).collect() == []


def test_notices_with_wrong_letters(spark):
    """Each notice is found, where it was put, with up to as many random edits as it may have."""
    rng = random.Random(4)
    rows, expected = [], {}
    for i in range(400):
        number = rng.randrange(len(licenses.NOTICES))
        notice = licenses.NOTICES[number]
        letters, firm = list(notice.text), max(licenses.firm_part(notice), 1)
        edits = rng.randint(0, notice.errors)
        for _ in range(edits):
            at = rng.randrange(firm, len(letters) - 1)
            if " " not in letters[at - 1 : at + 1]:
                letters[at : at + 1] = rng.choice([[], ["q"], [letters[at], "q"]])
        rows.append((i, f"zzz zzz {''.join(letters)} zzz", None))
        expected[i] = number, edits
    for row in licenses.find_notices(table(spark, rows)).collect():
        number, edits = expected[row["doc_id"]]
        match = [x for x in row["found"] if x["notice"] == number]
        assert len(match) == 1 and match[0]["first_word"] == 2 and match[0]["errors"] <= edits, (rows[row["doc_id"]], row)


@pytest.mark.parametrize("text", ["bit license", "my license", "apache helicopters", "general public", "public license", "accby"])
def test_other_words_are_no_notice(spark, text):
    found = licenses.license_labels(table(spark, [(1, text, None)])).first()
    assert (found["labels"], found["score"]) == ("", 0.0)
