"""Similarity join of documents by the Jaccard index of their word n-grams, as a blocked sparse product.

Documents and n-grams form an incidence matrix, which is multiplied with its transpose in blocks of
n-grams. A first product tells, for each document, how many of its n-grams any other text has; where
that is below the bound that its size sets, no partner can exist and the document is discarded. What
remains is linked to a few representatives each, by exact overlap. The same product, taken between the
groups found so far, then leaves only documents that may still link two groups. They are compared with
representatives of other groups, which merges many groups of one family. Only then are the pairs of what is
left enumerated over their rarest n-grams. Links are found without writing out all pairs of a large group.

N-grams are compared by 64-bit hashes. Equal texts are reduced to one before any product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from scorelens.llm import text_arrays as ta
from scorelens.llm.components import connected_components
from scorelens.session import materialize

WORDS = 5
MIN_PERCENT = 75
# Entries of the incidence matrix in one block of n-grams, about.
BLOCK_ENTRIES = 1 << 22
# Blocks at least, so that small products are computed in parallel too.
MIN_BLOCKS = 32
# Representatives that a document is compared with, one for each smallest hash of its n-grams.
SIGNATURES = 6
# Cells of the filter that keeps most discarded documents' text from being read again.
FILTER_CELLS = 1 << 20

_OTHER = np.uint64(0xD6E8FEB86659FD93)


def _sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: the sorted distinct n-grams of all rows, one after the other, and their number."""
    for block in ta.blocks(column):
        found = ta.words(block, lower=True)
        first, grams = ta.windows(found, WORDS)
        row = found.row[first]
        per_row = np.bincount(found.row, minlength=block.rows)
        for short in np.flatnonzero((per_row > 0) & (per_row < WORDS)):
            held = found.hashes[found.row == short]
            ordered = np.bitwise_xor.reduce(ta.mix(held + np.arange(len(held), dtype=np.uint64)), keepdims=True)
            row, grams = np.append(row, short), np.append(grams, ta.mix(ordered + np.uint64(len(held))))
        order = np.lexsort((grams, row))
        row, grams = row[order], grams[order]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
        yield grams[fresh], np.bincount(row[fresh], minlength=block.rows)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[ends] - total[ends - sizes]


def _fingerprints(grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _sums(ta.mix(grams), sizes).view(np.int64), _sums(ta.mix(grams ^ _OTHER), sizes).view(np.int64)


def ngram_sets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``n_shingles`` and a 128-bit fingerprint of its set of n-grams."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, 1):
            parts = [(sizes, *_fingerprints(grams, sizes)) for grams, sizes in _sets(batch.column(1))]
            if parts:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "print_a", "print_b"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(measure, "doc_id long, n_shingles long, print_a long, print_b long")


def _largest_partner(size: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Sizes up to which sets of n-grams, of which so many are shared, can have a partner."""
    return ((100 + MIN_PERCENT) * shared - MIN_PERCENT * size) // MIN_PERCENT


_PACKED = ("owners", "families", "totals", "limits", "sizes", "low", "high")
_BLOCK_SCHEMA = "block int, " + ", ".join(f"{name} binary" for name in _PACKED)


def _block_rows(
    grams: np.ndarray, sizes: np.ndarray, shared: np.ndarray, owners: np.ndarray, families: np.ndarray, blocks: int
):
    """The matrix entries of some documents as one packed row for each block of n-grams."""
    limits = _largest_partner(sizes.astype(np.int64), shared)
    place = np.repeat(np.arange(len(sizes)), sizes)
    block = (grams >> np.uint64(40)) % np.uint64(blocks)
    order = np.argsort(block.astype(np.uint32), kind="stable")
    ends = np.searchsorted(block[order], np.arange(1, blocks + 1))
    rows = []
    for number, entries in enumerate(np.split(order, ends[:-1])):
        if len(entries):
            held, counts = np.unique(place[entries], return_counts=True)
            column = grams[entries]
            rows.append(
                {
                    "block": number,
                    "owners": owners[held].tobytes(),
                    "families": families[held].tobytes(),
                    "totals": sizes[held].astype(np.int64).tobytes(),
                    "limits": limits[held].tobytes(),
                    "sizes": counts.astype(np.uint32).tobytes(),
                    "low": column.astype(np.uint32).tobytes(),
                    "high": (column >> np.uint64(32)).astype(np.uint16).tobytes(),
                }
            )
    return rows


_BLOCK_TYPES = pa.schema([("block", pa.int32()), *[(name, pa.binary()) for name in _PACKED]])


def _met_by_size(column: np.ndarray, family: np.ndarray, total: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Whether another family has each entry's n-gram in sets whose sizes leave room for a partner.

    One must be small enough for the entry's set, and one must allow a set as large as the entry's.
    """
    met = np.ones(len(column), bool)
    if not len(column):
        return met
    for value, bound in ((total, limit), (-limit, -total)):
        order = np.lexsort((value, column))
        ordered, families, values = column[order], family[order], value[order]
        begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(begins, len(ordered)))
        other = families != np.repeat(families[begins], counts)
        second = np.minimum.reduceat(np.where(other, values, np.iinfo(np.int64).max), begins)
        least = np.where(other, np.repeat(values[begins], counts), np.repeat(second, counts))
        met[order] &= least <= bound[order]
    return met


def _multiply_block(table: pa.Table) -> pa.Table:
    """For each owner in one block: how many of its n-grams occur in another family, in a set that fits its size."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    sizes = joined("sizes", np.uint32)
    column = joined("low", np.uint32) | joined("high", np.uint16).astype(np.uint64) << np.uint64(32)
    order = np.argsort(column)
    column = column[order]
    family = np.repeat(joined("families", np.int64), sizes)[order]
    begins = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
    shared = np.minimum.reduceat(family, begins) != np.maximum.reduceat(family, begins)
    keep = np.repeat(shared, np.diff(np.append(begins, len(column))))
    order, column, family = order[keep], column[keep], family[keep]
    owner, total, limit = (np.repeat(joined(name, np.int64), sizes)[order] for name in ("owners", "totals", "limits"))
    met = _met_by_size(column, family, total, limit)
    owner, column = owner[met], column[met]
    # Copies of a text have one owner, whose n-grams count once.
    _, once = np.unique(ta.mix(ta.mix(owner.view(np.uint64)) + column), return_index=True)
    owners, counts = np.unique(owner[once], return_counts=True)
    return pa.table({"owner": pa.array(owners, pa.int64()), "shared": pa.array(counts, pa.int64())})


def _shared_ngrams(blocks: DataFrame) -> DataFrame:
    """Sum the blocks' products: ``owner`` and how many of its n-grams another family has."""
    products = blocks.groupBy("block").applyInArrow(_multiply_block, "owner long, shared long")
    return products.groupBy("owner").agg(F.sum("shared").alias("shared"))


def _text_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Packed incidence matrix of whole texts; a text is its own family and owned by its fingerprint."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, sizes in _sets(batch.column(0)):
                owners, _ = _fingerprints(grams, sizes)
                _, first = np.unique(owners, return_index=True)
                once = np.zeros(len(sizes), bool)
                once[first] = True
                grams, sizes, owners = grams[np.repeat(once, sizes)], sizes[once], owners[once]
                rows = _block_rows(grams, sizes, sizes, owners, owners, blocks)
                yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK_TYPES)

    return docs.select(F.col("text").cast("string")).mapInArrow(pack, _BLOCK_SCHEMA)


def _set_blocks(sets: DataFrame, blocks: int) -> DataFrame:
    """Packed incidence matrix of rows (doc_id, component, shared, grams)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(3)
            sizes = np.diff(grams.offsets.to_numpy())
            values = grams.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ids, groups, shared = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            rows = _block_rows(values, sizes, shared, ids, groups, blocks)
            yield pa.RecordBatch.from_pylist(rows, schema=_BLOCK_TYPES)

    return sets.select("doc_id", "component", "shared", "grams").mapInArrow(pack, _BLOCK_SCHEMA)


def _blocks(entries: int) -> int:
    return max(MIN_BLOCKS, entries // BLOCK_ENTRIES + 1)


def _large_enough(shared: Column, size: Column) -> Column:
    """Whether a document that shares so many n-grams can have a partner: the union is at least its size."""
    return 100 * shared >= MIN_PERCENT * size


def _with_ngrams(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """n-grams and signatures of the chosen documents, read from their texts again.

    A filter of fixed size passes all chosen documents and few others, so texts need no shuffle.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_CELLS)).cast("int")
    cells = chosen.select(cell.alias("cell")).distinct()  # at most FILTER_CELLS rows
    passed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("cell", cell)
    passed = passed.join(F.broadcast(cells), "cell", "left_semi").select("doc_id", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ta.mix(np.arange(1, SIGNATURES + 1, dtype=np.uint64))
        for batch in ta.portions(batches, 1):
            first = 0
            for grams, sizes in _sets(batch.column(1)):
                ends = np.cumsum(sizes)
                full = sizes > 0
                marks = np.zeros((len(sizes), SIGNATURES), np.int64)
                for number, turn in enumerate(turns):
                    if full.any():
                        least = np.minimum.reduceat(ta.mix(grams ^ turn), (ends - sizes)[full])
                        marks[full, number] = least.view(np.int64)
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), grams.view(np.int64))
                signs = pa.ListArray.from_arrays(
                    np.arange(len(sizes) + 1, dtype=np.int32) * SIGNATURES, marks.ravel()
                )
                ids = batch.column(0).slice(first, len(sizes))
                first += len(sizes)
                yield pa.RecordBatch.from_arrays([ids, lists, signs], names=["doc_id", "grams", "marks"])

    found = passed.mapInArrow(extract, "doc_id long, grams array<long>, marks array<long>")
    return found.join(chosen, "doc_id")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct pairs (a, b) whose overlap reaches the bound that both sizes set."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    sizes = F.size("grams_a") + F.size("grams_b")
    smaller, larger = F.least(F.size("grams_a"), F.size("grams_b")), F.greatest(F.size("grams_a"), F.size("grams_b"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .where((100 * smaller >= MIN_PERCENT * larger) & ((100 + MIN_PERCENT) * overlap >= MIN_PERCENT * sizes))
        .select("a", "b")
    )


def _representative_pairs(sets: DataFrame) -> DataFrame:
    """Pair every document with the representative of each signature value.

    That is the document with the smallest share of n-grams of its own: of many altered copies it is
    nearest to the text they stem from, so most copies are similar to it even if not to each other.
    """
    own = 1 - F.col("shared") / F.size("grams")
    signs = sets.select("doc_id", own.alias("own"), F.posexplode("marks").alias("place", "mark"))
    least = F.min(F.struct("own", "doc_id"))["doc_id"]
    heads = signs.groupBy("place", "mark").agg(least.alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return signs.join(heads, ["place", "mark"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _crossing_pairs(sets: DataFrame) -> DataFrame:
    """Pair every document with one representative of each signature value that is in another component."""
    own = 1 - F.col("shared") / F.size("grams")
    signs = sets.select("doc_id", "component", own.alias("own"), F.posexplode("marks").alias("place", "mark"))
    best = F.min(F.struct("own", "doc_id", "component"))
    heads = signs.groupBy("place", "mark", "component").agg(F.min(F.struct("own", "doc_id")).alias("head"))
    heads = heads.select("place", "mark", "head.own", "head.doc_id", "component")
    first = heads.groupBy("place", "mark").agg(best.alias("first"))
    others = heads.join(first, ["place", "mark"]).where(F.col("component") != F.col("first.component"))
    both = others.groupBy("place", "mark").agg(F.first("first").alias("first"), best.alias("second"))
    head = F.when(F.col("component") != F.col("first.component"), F.col("first.doc_id")).otherwise(F.col("second.doc_id"))
    return signs.join(both, ["place", "mark"]).select(F.col("doc_id").alias("a"), head.alias("b")).distinct()


def _room(most: Column, sizes: Column) -> Column:
    """Whether an overlap of at most ``most`` can suffice for two sets of ``sizes`` n-grams together."""
    return (100 + MIN_PERCENT) * most >= MIN_PERCENT * sizes


def _count_block(table: pa.Table) -> pa.Table:
    """For each owner in one block: its n-grams that another family has too, and how many owners have each."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    sizes = joined("sizes", np.uint32)
    column = joined("low", np.uint32) | joined("high", np.uint16).astype(np.uint64) << np.uint64(32)
    owner, family = (np.repeat(joined(name, np.int64), sizes) for name in ("owners", "families"))
    order = np.argsort(column)
    ordered = column[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(begins, len(ordered)))
    crossing = np.minimum.reduceat(family[order], begins) != np.maximum.reduceat(family[order], begins)
    owners = np.zeros(len(column), np.int64)
    owners[order] = np.repeat(np.where(crossing, counts, 0), counts)
    column, owner, owners = column[owners > 0], owner[owners > 0], owners[owners > 0]
    order = np.argsort(owner, kind="stable")
    held, first = np.unique(owner[order], return_index=True)
    pack = lambda values: pa.array([part.tobytes() for part in np.split(values[order], first[1:])][: len(held)], pa.binary())
    return pa.table({"doc_id": pa.array(held, pa.int64()), "grams": pack(column), "docs": pack(owners)})


def _rare_ngrams(sets: DataFrame) -> DataFrame:
    """The n-grams by which a document can meet a partner in another component, with the overlap left from there.

    A document's n-grams are put in order: first those that no other component has, then the rarest. If
    the first one shared with a partner is in place p of n, at most n + 1 - p are shared in all.
    """
    entries = sets.agg(F.sum(F.size("grams"))).first()[0] or 0
    counted = _set_blocks(sets, _blocks(entries)).groupBy("block").applyInArrow(
        _count_block, "doc_id long, grams binary, docs binary"
    )
    counted = counted.groupBy("doc_id").agg(F.collect_list(F.struct("grams", "docs")).alias("parts"))
    rows = sets.select("doc_id", "component", "shared", F.size("grams").alias("n")).join(counted, "doc_id")
    names = ["gram", "doc_id", "component", "n", "most"]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams = np.frombuffer(b"".join(part["grams"] for part in row["parts"]), np.int64)
                docs = np.frombuffer(b"".join(part["docs"] for part in row["parts"]), np.int64)
                most = np.minimum(np.arange(len(grams), 0, -1), row["shared"])
                kept = np.lexsort((grams, docs))[100 * most >= MIN_PERCENT * row["n"]]
                same = [np.full(len(kept), row[name]) for name in names[1:4]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (grams[kept], *same, most[: len(kept)])], names=names)

    return rows.mapInArrow(rank, ", ".join(f"{name} long" for name in names))


def _remaining_pairs(sets: DataFrame) -> DataFrame:
    """All pairs across components that can reach the bound, found by the rarest n-gram that they share.

    The overlap left at an n-gram limits the partner's size, so frequent n-grams rarely join anything.
    """
    rare = materialize(_rare_ngrams(sets), "ngram-rare")
    smallest = rare.groupBy("gram").agg(F.min("n").alias("least"))
    roomy = rare.join(smallest, "gram").where(_room(F.col("most"), F.col("n") + F.col("least")))
    rare = materialize(roomy, "ngram-rare")
    apart = rare.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rare = materialize(rare.join(apart.where("low <> high"), "gram", "left_semi"), "ngram-rare")
    a, b = rare.alias("a"), rare.alias("b")
    near = _room(F.least("a.most", "b.most"), F.col("a.n") + F.col("b.n")) & (F.col("a.doc_id") > F.col("b.doc_id"))
    met = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") != F.col("b.component")) & near)
    return met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def _still_open(grouped: DataFrame) -> DataFrame:
    """Those documents that share enough n-grams with other components to have a partner there."""
    entries = grouped.agg(F.sum(F.size("grams"))).first()[0] or 0
    shared = _shared_ngrams(_set_blocks(grouped, _blocks(entries))).withColumnRenamed("owner", "doc_id")
    enough = _large_enough(F.col("shared"), F.size("grams"))
    return materialize(grouped.drop("shared").join(shared, "doc_id").where(enough), "ngram-open")


def _regrouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The documents with the ``component`` that the links put them in; without a link, one of their own."""
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = sets.drop("component").join(found, "doc_id", "left")
    return materialize(grouped.withColumn("component", F.coalesce("component", "doc_id")), "ngram-groups")


def _open_sets(sets: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that may still link two components, and the links that merged components on the way."""
    grouped = _still_open(_regrouped(sets, links))
    merged = materialize(_similar(_crossing_pairs(grouped), grouped), "ngram-links")
    if merged.isEmpty():
        return grouped, merged
    known = grouped.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    return _still_open(_regrouped(grouped, merged.unionByName(known))), merged


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of five-word shingles have a Jaccard index of 0.75 or more;
    ``component_id`` is the smallest id reachable by links. Words are runs of characters other than
    ASCII white space, with A-Z in lower case. A text of one to four words is a single shingle. Null,
    empty and blank texts have none and link with nothing. Rows with a repeated id are one document.
    """
    sets = materialize(ngram_sets(docs), "ngram-sets")
    prints = ["n_shingles", "print_a", "print_b"]
    distinct = materialize(
        sets.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("head")), "ngram-distinct"
    )
    entries = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = _shared_ngrams(_text_blocks(docs, _blocks(entries)))
    chosen = materialize(
        distinct.join(shared, F.col("print_a") == F.col("owner"))
        .where(_large_enough(F.col("shared"), F.col("n_shingles")))
        .select(F.col("head").alias("doc_id"), "shared"),
        "ngram-chosen",
    )
    grams = materialize(_with_ngrams(docs, chosen), "ngram-lists")
    links = materialize(_similar(_representative_pairs(grams), grams), "ngram-links")
    open_sets, merged = _open_sets(grams, links)
    more = materialize(_similar(_remaining_pairs(open_sets), open_sets), "ngram-links")
    found = connected_components(links.unionByName(merged).unionByName(more)).select(F.col("node").alias("head"), "component")
    heads = distinct.join(found, "head", "left").withColumn("component", F.coalesce("component", "head"))
    return sets.join(heads.drop("head"), prints, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
