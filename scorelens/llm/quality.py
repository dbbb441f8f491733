"""Quality rules: fixed limits on repetition and length, then robust multivariate outliers.

Each text is described by a vector of transformed statistics. For every language and source, the
minimum-covariance-determinant estimate finds the centre and spread of the tightest ``CORE_SHARE`` of
the documents, and a document far from its group's centre by Mahalanobis distance is rejected. The
estimate's concentration steps are aggregations over all documents, so no group is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from scorelens.llm import text_arrays as ta
from scorelens.session import materialize

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# Share of a group's documents that the robust estimate rests on, and the factor from the covariance of
# that core to the whole's: for five normal statistics, 0.51 / P(chi-square with 7 degrees of freedom < 4.425).
CORE_SHARE = 0.51
CORE_SCALE = 1.887
# Steps end once no determinant's logarithm falls by this much.
SETTLED = 0.01
# Groups with fewer usable documents share the estimate of all documents.
MIN_GROUP = 200
# Squared distance beyond which a document is an outlier: the chi-square value with five degrees of freedom
# that one normal document in 10,000 exceeds.
MAX_DISTANCE = 25.74

# Transformed statistics, each with the smallest spread that counts as variation. The floor keeps a
# statistic that is constant in the core, such as a symbol count of 0, from turning trifles into outliers.
VECTOR = {
    "log_words": 0.5,
    "word_length": 0.6,
    "symbol_share": 0.06,
    "repeated_line_share": 0.15,
    "repeated_word_share": 0.12,
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _block_counts(block: ta.Block) -> dict[str, np.ndarray]:
    rows = block.rows
    found = ta.words(block)
    in_word = ~ta.WHITE_SPACE[block.data]
    first, hashes = ta.windows(found, 3)
    _, place, times = np.unique(
        ta.within_row(found.row[first], hashes), return_inverse=True, return_counts=True
    )
    repeated = np.zeros(len(found.row), bool)
    for step in range(3):
        repeated[first[times[place] > 1] + step] = True

    line = ta.lines(block)
    sums = np.concatenate([[0], np.cumsum(in_word)])
    with_word = sums[line.ends] > sums[line.starts]
    line_row = line.row[with_word]
    _, originals = np.unique(ta.within_row(line_row, line.hashes[with_word]), return_index=True)
    n_lines = np.bincount(line_row, minlength=rows)
    return {
        "n_words": np.bincount(found.row, minlength=rows),
        "word_chars": ta.per_row(block, in_word & ((block.data & 0xC0) != 0x80)),
        "n_symbols": ta.per_row(block, _SYMBOLS[block.data]),
        "n_dup_lines": n_lines - np.bincount(line_row[originals], minlength=rows),
        "n_repeat_words": np.bincount(found.row[repeated], minlength=rows),
        "n_lines": n_lines,
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, source and counts over its whole text.

    ``n_words`` words split by ASCII white space, ``word_chars`` code points in them, ``n_symbols``
    symbol characters, ``n_dup_lines`` lines equal to an earlier one, ``n_repeat_words`` words inside
    three-word windows that the text holds twice or more. Null text counts as empty.
    """
    names = ["doc_id", "lang", "source"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, 3):
            parts = [_block_counts(block) for block in ta.blocks(batch.column(3))]
            if parts:
                counts = [pa.array(np.concatenate([p[c] for p in parts]), pa.int64()) for c in _COUNTS]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *counts], names=[*names, *_COUNTS])

    narrow = docs.select(
        "doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string")
    )
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS)
    return narrow.mapInArrow(count, schema)


def _vector() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "log_words": F.log1p("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
    }


_DIMS = len(VECTOR)


_PAIRS = [(i, j) for i in range(_DIMS) for j in range(i, _DIMS)]


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and upper triangle of the covariance of the vectors, per group and start."""
    return rows.groupBy("family", "start").agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(_DIMS)]).alias("centre"),
        F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in _PAIRS]).alias("spread"),
    )


def _starts(core: DataFrame) -> DataFrame:
    """First estimates per group: all its documents, medians with robust scales, and medians alone."""
    medians = core.groupBy("family").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(_DIMS)]).alias("centre")
    )
    medians = materialize(medians, "quality-medians")
    away = [F.abs(F.col("x")[i] - F.col("centre")[i]) for i in range(_DIMS)]
    # The median distance from the median is 1 / 1.4826 standard deviations of a normal distribution.
    squares = [F.pow(1.4826 * F.percentile_approx(a, 0.5, 1000), F.lit(2.0)) for a in away]
    scaled = core.join(medians, "family").groupBy("family").agg(
        F.first("centre").alias("centre"),
        F.array(*[squares[i] if i == j else F.lit(0.0) for i, j in _PAIRS]).alias("spread"),
    )
    flat = medians.withColumn("spread", F.array(*[F.lit(0.0) for _ in _PAIRS]))
    named = [frame.select("family", F.lit(n).alias("start"), "centre", "spread") for n, frame in [(1, scaled), (2, flat)]]
    return _moments(core.withColumn("start", F.lit(0))).unionByName(named[0]).unionByName(named[1])


def _inverted(moments: DataFrame) -> DataFrame:
    """Per group and start: centre, the inverse of its rescaled covariance with each statistic's floor
    added, and ``volume``, the logarithm of that covariance's determinant."""
    floor = np.diag(np.square(list(VECTOR.values())))
    upper = np.triu_indices(_DIMS)

    def invert(batches):
        for frame in batches:
            inverses, volumes = [], []
            for packed in frame["spread"]:
                spread = np.zeros((_DIMS, _DIMS))
                spread[upper] = packed
                spread = CORE_SCALE * (spread + np.triu(spread, 1).T) + floor
                inverses.append(np.linalg.inv(spread).ravel().tolist())
                volumes.append(float(np.linalg.slogdet(spread)[1]))
            yield frame[["family", "start", "centre"]].assign(inverse=inverses, volume=volumes)

    schema = "family string, start int, centre array<double>, inverse array<double>, volume double"
    return materialize(moments.mapInPandas(invert, schema), "quality-estimate")


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of ``x`` from the centre of its group, for each of its estimates."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(_DIMS)]
    terms = [away[i] * away[j] * F.col("inverse")[i * _DIMS + j] for i in range(_DIMS) for j in range(_DIMS)]
    joined = rows.join(estimate, "family", "left")
    return joined.withColumn("distance", sum(terms[1:], terms[0])).drop("centre", "inverse")


def _tightest(core: DataFrame) -> DataFrame:
    """Per group: centre and inverse of the smallest estimate that the concentration steps settle on."""
    estimate, steps = _inverted(_starts(core)), 0
    while True:
        cuts = _with_distance(core, estimate).groupBy("family", "start").agg(
            F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut")
        )
        bounded = materialize(estimate.drop("volume").join(cuts, ["family", "start"]), "quality-cuts")
        after = _inverted(_moments(_with_distance(core, bounded).where(F.col("distance") <= F.col("cut"))))
        before = estimate.select("family", "start", F.col("volume").alias("earlier"))
        shrunk = after.join(before, ["family", "start"]).agg(F.max(F.col("earlier") - F.col("volume"))).first()[0]
        estimate, steps = after, steps + 1
        # The first step leaves the starts, whose determinants are not comparable with those of a core.
        if shrunk is None or (steps > 1 and shrunk < SETTLED):
            break
    best = estimate.groupBy("family").agg(F.min_by(F.struct("centre", "inverse"), F.struct("volume", "start")).alias("best"))
    return materialize(best.select("family", "best.*"), "quality-estimate")


def robust_outliers(stats: DataFrame) -> DataFrame:
    """Add ``distance`` and ``outlier`` to rows of :func:`text_statistics`.

    Concentration steps keep the documents nearest to the centre and estimate again, from several starts,
    until no estimate shrinks any more; the one with the smallest determinant counts. Junk is thus found
    as long as it makes up less than half of a group. Documents below ``MIN_WORDS`` words are too short to
    describe and stay out of the estimates. Groups too small for an estimate of their own are estimated
    together. An empty table gives an empty table.
    """
    usable = F.col("n_words") >= MIN_WORDS
    vectors = stats.withColumn("x", F.array(*_vector().values())).withColumn(
        "family", F.to_json(F.struct("lang", "source"))
    )
    large = vectors.where(usable).groupBy("family").count().where(F.col("count") >= MIN_GROUP)
    grouped = vectors.join(large, "family", "left").withColumn(
        "family", F.when(F.col("count").isNotNull(), F.col("family")).otherwise("small groups")
    )
    grouped = materialize(grouped.drop("count"), "quality-vectors")
    return (
        _with_distance(grouped, _tightest(grouped.where(usable)))
        .withColumn("outlier", F.coalesce(F.col("distance") > MAX_DISTANCE, F.lit(False)))
        .drop("x", "family")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text, lang, source): counts, ``base_failed`` and ``kept``.

    A document fails the fixed rules with fewer than 50 words, or with more than half of its words in
    repeated three-word windows; null and empty texts fail. One that passes is kept unless it is an
    outlier of its language and source. Null languages and sources form groups of their own, repeated
    rows are judged alike, other columns are ignored.
    """
    judged = robust_outliers(materialize(text_statistics(docs), "quality-statistics"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED_SHARE) * F.col("n_words")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance",
    )
