"""Document operators against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scorelens.llm import bpe, language, ngram_join, packing, pii, quality, sharding, toxicity
from scorelens.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, score double"
LONG = " ".join(f"word{i % 997}" for i in range(9000))
BASE = " ".join(f"alpha{i}" for i in range(60))


def _texts() -> list[str | None]:
    near = BASE.replace("alpha30", "changed")
    odd = ["", None, "  \n\t ", "one", "ONE", "two words", "İstanbul ΣΑΣ é café's <|endoftext|> 日本語 😀😀", "it's 12a3.!?\x1c\x85b"]
    return [BASE, BASE.upper(), near, BASE[: len(BASE) // 2], LONG, LONG + " tail", "x" * 5000, "ab'st" * 900, *odd]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 3 else None, None, 0.5) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def _shingles(text):
    words = (text or "").encode().lower().split()
    return set(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else {tuple(words)} if words else set()


def test_ngram_join_equals_brute_force(docs):
    sets = [_shingles(text) for text in _texts()]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = _by_id(ngram_join.similar_documents(docs))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == [
        (len(s), root[i]) for i, s in enumerate(sets)
    ]


def _components(texts):
    """Smallest index reachable by links, for every text, from all pairs."""
    sets = [_shingles(text) for text in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_ngram_join_merges_a_family_with_a_line_in_every_document(spark):
    """Copies that drift apart, so that groups link only through some members; all texts share one line."""
    rng = np.random.default_rng(11)
    line = " ".join(f"common{i}" for i in range(12))
    base = [f"stem{i}" for i in range(90)]
    texts = []
    for i in range(260):
        words = list(base)
        for place in rng.choice(90, rng.integers(1, 5), replace=False):
            words[place] = f"new{rng.integers(60)}"
        texts.append(line + " " + " ".join(words))
    texts += [line + " " + " ".join(f"own{i}x{j}" for j in range(30)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {row["doc_id"]: row["component_id"] for row in ngram_join.similar_documents(docs).collect()}
    expected = _components(texts)
    assert len(set(expected)) > 61 and [found[i] for i in range(len(texts))] == expected


def test_ngram_join_finds_all_links_of_altered_copies(spark):
    """Copies altered so much that only some pairs reach the threshold."""
    rng = np.random.default_rng(5)
    texts = []
    for i in range(150):
        words = [f"w{k}" for k in range(80 + 30 * (i % 2))]
        for place in rng.choice(80, rng.integers(0, 5), replace=False):
            words[place] = f"new{i}"
        texts.append(" ".join(words))
    sets = [_shingles(text) for text in texts]
    linked = np.array([[100 * len(a & b) >= 75 * len(a | b) for b in sets] for a in sets])
    root = np.arange(len(sets))
    for _ in sets:
        root = np.minimum(root, np.where(linked, root[None], len(sets)).min(axis=1))
    found = _by_id(ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].component_id for i in range(len(sets))] == root.tolist() and len(set(root)) > 2


def test_encoding_equals_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(vocabulary())
    found = _by_id(bpe.decode(bpe.encode(docs, vocabulary()), vocabulary()))
    for i, text in enumerate(_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert bytes(found[i].token_ids) == np.array(ids, "<u4").tobytes(), i
        assert found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False), i


@pytest.mark.parametrize("alphabet", ["abcdefgh", "ab'st.é😀1", "日本é'"])
def test_halves_join_to_the_whole_encoding(alphabet):
    codec = bpe.codec(vocabulary())
    text = "".join(np.random.default_rng(1).choice(list(alphabet), 4000))
    assert [t[0] for t in bpe.encode_tree(text, codec.whole, leaf=200)] == [t[0] for t in codec.whole(text)]


def test_packing_leaves_no_gap_and_few_sequences(docs):
    pieces = packing.pack(packing.token_pieces(docs, vocabulary(), 256), 256).toPandas()
    assert set(pieces["doc_id"]) == set(range(len(_texts())))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= 256
    assert pieces["sequence_id"].nunique() <= pieces["length"].sum() / 256 + 2


PERSONAL = [
    "mail a.b@c-d.org_e@f.gh, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, +1 (555) 010-9999.",
    "1.2.3.4.5 and 4111 1111 1111 1112 then +12 and x@y and GB82 WEST 1234 5698 7654 32",
    "￿a@b.cd 😀 +49 30 1234567 " + "9" * 3000,
    "",
    None,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark):
    """All personal data here is made up for the test."""
    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = _by_id(pii.with_spans(rows).select("*", pii.listed(F.col("pii_spans"), pii.BASE_KINDS).alias("base")))
    for i, text in enumerate(PERSONAL):
        spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "")
            if _valid(kind, m[0])
        ]
        assert found[i].base == ",".join(spans)
    assert "iban" in [s.kind for s in found[1].pii_spans]
    clean = _by_id(pii.redact(rows))
    assert clean[0].text.startswith("mail [EMAIL]") and "4111" not in clean[0].text and clean[4].text is None


def test_personal_data_in_long_texts(spark):
    """Tens of thousands of matches in one text; all addresses and numbers are made up for the test."""
    mails = "".join(f"é{i} ab{i}@cd.org, " for i in range(20_000))
    rows = spark.createDataFrame([(0, mails), (1, "123 45 6789, " * 40_000)], "doc_id long, text string")
    found = _by_id(pii.with_spans(rows).select("doc_id", F.transform("pii_spans", lambda s: s["start"]).alias("starts")))
    assert found[0].starts == [m.start() for m in re.finditer(PATTERNS["email"], mails)] and not found[1].starts
    clean = _by_id(pii.redact(rows))
    assert clean[0].text == "".join(f"é{i} [EMAIL], " for i in range(20_000)) and clean[1].text == "123 45 6789, " * 40_000


def test_quality_counts_and_verdicts(spark, docs):
    text = "a b c\n\nx y z\na b c\n # \n #  \n \n"
    odd = spark.createDataFrame([(99, text, "en", "s", 1.0)], SCHEMA)
    found = _by_id(quality.quality_verdicts(docs.unionByName(odd)))
    row = found[99]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (11, 11, 2, 1, 6)
    assert found[0].kept and not found[8].kept and found[9].base_failed
    assert len(found) == len(_texts()) + 1


def test_junk_in_a_third_of_a_group_is_found(spark):
    """Counts made up for the test: one document in three is a quarter symbols, the others a hundredth."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(900):
        words = int(rng.integers(100, 400))
        chars = int(words * rng.normal(5, 0.3))
        rows.append((i, "en", "web", words, chars, int(chars * (0.25 if i % 3 == 0 else 0.01)), 0, 0, 10))
    names = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
    found = _by_id(quality.robust_outliers(spark.createDataFrame(rows, "doc_id long, lang string, source string, " + names)))
    assert [found[i].outlier for i in range(900)] == [i % 3 == 0 for i in range(900)]


def test_more_than_two_hundred_languages_are_learnt(spark):
    """Languages made up for the test: each writes with three letters of its own."""
    letters = lambda k: "".join(chr(0x4E00 + 3 * k + j) for j in range(3))
    rows = [(k, letters(k) * (i + 5), f"l{k}") for k in range(210) for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.unionByName(table.where("doc_id = 0")))
    assert len(model.languages) == 210
    told = language.predict(table, model, {"lang": F.col("lang")})
    assert told.where("lang = lang_pred").count() > 0.9 * len(rows)


def test_classifiers_learn(spark):
    words = {"en": "the house and garden", "de": "das haus und der garten", "fr": "la maison et le jardin"}
    rng = np.random.default_rng(0)
    rows = []
    for i in range(600):
        lang = list(words)[i % 3]
        toxic = int(i % 5 == 0)
        text = " ".join(rng.choice(words[lang].split(), 30)) + (" vile" if toxic else "")
        rows.append((i, text, lang, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    fold = {"doc_id": F.col("doc_id"), "lang": F.col("lang"), "toxic": F.col("toxic")}
    told = language.predict(table, language.train(table.where("doc_id < 400")), fold).where("doc_id >= 400")
    assert told.where("lang = lang_pred").count() >= 198
    model = toxicity.train(toxicity.labelled_sample(table, table.where("doc_id < 400")))
    assert toxicity.score(table, model, fold).where("doc_id >= 400 and toxic = predicted").count() >= 198


def test_toxicity_scores_do_not_depend_on_the_sample(spark, monkeypatch):
    """Texts that tell nothing score like the share of toxic ones, also if each label is sampled to one size."""
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(BASE.split(), 5)), int(i % 10 == 0)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_PER_LABEL", 300)
    model = toxicity.train(toxicity.labelled_sample(table, table))
    blank = spark.createDataFrame([(1, "")], "doc_id long, text string")
    assert toxicity.score(blank, model, {"doc_id": F.col("doc_id")}).first()["score"] < 0.2


def test_shards_fit_and_keep_all_rows(spark):
    rows = spark.range(3000).select((F.col("id") % 1500).alias("doc_id"), F.repeat(F.lit("x"), F.lit(100)).alias("text"))
    hot = spark.range(200).select(F.lit(-1).cast("long").alias("doc_id"), F.repeat(F.lit("y"), F.lit(100)).alias("text"))
    shards = sharding.assign_shards(rows.unionByName(hot), ["doc_id"], F.octet_length("text"), 5000)
    sizes = shards.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("held"), F.max("shard_bytes").alias("said")).collect()
    assert sum(s.held for s in sizes) == 320_000 and all(s.held == s.said <= 5000 for s in sizes)


def test_empty_tables_and_texts_give_defined_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        ngram_join.similar_documents(none),
        quality.quality_verdicts(none),
        bpe.encode(none, vocabulary()),
        packing.pack(packing.token_pieces(none, vocabulary())),
        pii.redact(none),
        sharding.assign_shards(none, ["doc_id"], F.octet_length("text")),
        language.predict(none, language.train(none), {"doc_id": F.col("doc_id")}),
        toxicity.score(none, toxicity.train(none.select("text", F.lit(1).alias("toxic"))), {"doc_id": F.col("doc_id")}),
    ):
        assert result.count() == 0
    blank = spark.createDataFrame([(1, None), (2, " 12 "), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict(blank, None, {"doc_id": F.col("doc_id")}).collect()} == {"und"}


def test_pipeline_filters_rows_not_ids(spark):
    """Null and repeated ids: each row is kept or dropped by its own text."""
    other = BASE.replace("alpha", "beta")
    rows = [(None, BASE), (None, other), (1, BASE), (1, "short"), (2, other), (2, other), (3, LONG)]
    table = spark.createDataFrame([(i, text, "en", None, 0.5) for i, text in rows], SCHEMA)
    good = corpus_pipeline.keep_good(spark, table, "")
    key = lambda row: (row[0] or 0, row[1])
    found = [(r.doc_id, r.text) for r in good.collect()]
    assert sorted(found, key=key) == sorted([r for r in rows if r[1] not in ("short", LONG)], key=key)
    single = corpus_pipeline.drop_near_copies(spark, table, "")
    assert sorted((r.doc_id, r.text) for r in single.collect()) == [(1, BASE), (1, "short"), (2, other), (3, LONG)]
