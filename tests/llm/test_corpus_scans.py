"""Licence scans, resampling and spelling groups against plain Python versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorelens.llm import licenses, queries, resampling

LOWER = {upper: upper + 32 for upper in range(65, 91)}
SCHEMA = "doc_id long, text string, score double, rank string, found string, weight int, place int"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _texts():
    rng = random.Random(3)
    stems = ["harbour", "lantern", "meadow", "copper", "élan", "orchard", "winter", "letters", "ÀÉ", "x", "naïve"]
    texts = [" ".join(rng.choice(stems) for _ in range(rng.randrange(5, 120))) for _ in range(60)]
    texts += ["The MIT License, the mit-license; MIT\nLICENSE mit  licenses", "GNU Lesser General Public License" * 3]
    texts += [None, "", " .,\n", "w" * 3000 + " " + "y" * 47 + " z", "Apache License MIT License", "日本語 mit license 😀", "a b"]
    return texts + [texts[0], texts[0], "harbor harbours lanten " * 30, "lantern " * 4000]


def _write(spark, scratch, rows, benchmark):
    docs = spark.createDataFrame([(*row, 0.5, "r", None, 1, 2) for row in rows], SCHEMA).repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(t,) for t in benchmark], "text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = list(enumerate(_texts()))
    return _write(spark, str(tmp_path_factory.mktemp("corpus")), rows, ["harbour lantern meadow", None, "copper x"])


def test_licence_places_equal_brute_force(spark, folder):
    found = {row["doc_id"]: row for row in queries.document_licenses(spark, folder).collect()}
    for doc_id, text in enumerate(_texts()):
        words, places = _words(text), []
        for phrase in queries.COUNTED_PHRASES:
            size = len(phrase.split())
            starts = [i for i in range(len(words)) if words[i : i + size] == phrase.split()]
            places += [(start, licenses.PHRASES[phrase]) for start in starts]
        row = found[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) | {""}
        assert row["score"] == (licenses.MENTION_SCORE if row["labels"] else 0)


def test_notices_need_their_key_phrases(spark):
    notice = licenses.NOTICES[3]
    edited = "Some code. " + notice.text.replace("source code must", "source code by Some Author must") + " Other words."
    without_key = notice.text.replace("conditions are met", "rules hold")
    scattered = " ".join(sorted(notice.text.split()))
    rows = [(0, notice.text), (1, edited), (2, without_key), (3, scattered), (4, f"{notice.text} {notice.text}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["found"] for row in licenses.scan(docs, {"doc_id": F.col("doc_id")}).collect()}
    assert [[(entry["label"], entry["start"]) for entry in found[i]] for i in range(4)] == [[("bsd", 0)], [("bsd", 2)], [], []]
    assert found[0][0]["score"] == 1 and 0.9 < found[1][0]["score"] <= 1
    assert [entry["start"] for entry in found[4]] == [0, len(_words(notice.text))]


def test_draw_equals_brute_force(spark, folder):
    def buckets(text):
        words = _words(text)
        grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return [zlib.crc32(gram.encode()) % resampling.BUCKETS for gram in grams]

    held = [buckets(text) for text in _texts()]
    source = Counter(bucket for row in held for bucket in row)
    target = Counter(bucket for text in ("harbour lantern meadow", "copper x") for bucket in buckets(text))
    sizes = source.total() + resampling.BUCKETS, target.total() + resampling.BUCKETS
    expected = []
    for doc_id, row in enumerate(held):
        gains = [(target[b] + 1) * sizes[0] / ((source[b] + 1) * sizes[1]) for b in row]
        weight = sum(math.floor(1000 * math.log(gain)) for gain in gains)
        number = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32)))
        expected.append((doc_id, len(row), weight, weight + noise))
    fit = [row for row in expected if len(_words(_texts()[row[0]])) >= resampling.MIN_WORDS]
    drawn = sorted(fit, key=lambda row: (-row[3], row[0]))[: len(fit) * 5 // 100]
    ranks = {row[0]: place for place, row in enumerate(drawn, 1)}
    found = sorted(tuple(row) for row in queries.resampled_documents(spark, folder).collect())
    assert ranks and found == [(*row, ranks.get(row[0])) for row in expected]


def test_radix_ranks_equal_a_sort(spark, scratch):
    rng = random.Random(8)
    wide = [-(2**63), 2**63 - 1, 0, -1, 1]
    rows = [(i * 7, rng.randrange(-300, 300), rng.choice(wide)) for i in range(9000)]
    spark.createDataFrame(rows, "place long, first long, second long").repartition(4).write.parquet(f"{scratch}/rows")
    found = resampling.radix_ranks(spark.read.parquet(f"{scratch}/rows"), ["first", "second"]).orderBy("rank").collect()
    ordered = sorted(rows, key=lambda row: (row[1], row[2], row[0]))
    assert [tuple(row) for row in found] == [(row[0], rank) for rank, row in enumerate(ordered, 1)]


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _grouped(counts):
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 2 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_repeated_rows_and_ids_are_ranked_each(spark):
    rows = [(5, 30, 9)] * 40 + [(None, 30, 9)] * 20 + [(6, 3, 99)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long")
    drawn = resampling.draw(scored, percent=70).where("rank IS NOT NULL").orderBy("rank").collect()
    assert [row["rank"] for row in drawn] == list(range(1, 43))
    assert [row["doc_id"] for row in drawn] == [5] * 40 + [None] * 2
