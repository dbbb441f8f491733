"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

The tokenizer drops white space and never merges across it, so a text's tokens are those of its words,
and a worker encodes each distinct word once. Text that no white space splits is encoded as a tree:
its halves separately, then a window around the join that grows until both sides agree with it.
Long documents are cut the same way and their pieces encoded in parallel.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scorelens.llm import text_arrays as ta

Tokens = list[tuple[int, int, int]]

# Characters of a document that one task encodes at a time; longer documents are cut in halves.
PIECE_CHARS = 1 << 14
# Characters of unsplit text that are encoded at once.
LEAF_CHARS = 1 << 11
# Characters on each side of a join that are encoded again at first.
WINDOW_CHARS = 64
# Distinct words and parts of words that a worker remembers before it starts afresh.
MAX_WORDS = 2_000_000

# How the vocabulary splits lower-case text: runs of letters, single digits, runs of other signs.
_SPACE, _LETTER, _DIGIT, _SIGN, _WHOLE = range(5)
_CLASSES = np.full(256, _WHOLE, np.uint8)
_CLASSES[0x21:0x7F] = _SIGN
_CLASSES[ta.WHITE_SPACE] = _SPACE
_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_CLASSES[ord("a") : ord("z") + 1] = _LETTER
_CLASSES[ord("'")] = _WHOLE  # it may begin a contraction


def _parts(block: ta.Block) -> tuple[np.ndarray, ta.Spans]:
    """Bytes of a block, and the spans in them that can be encoded on their own.

    Words of plain or Latin-1 letters, digits and signs are cut into parts. A word with anything else,
    such as an apostrophe, another script or the name of a special token, stays whole and unchanged.
    """
    data = ta.LOWER[block.data]
    kind = _CLASSES[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    follow = data[lead + 1]
    letter = (follow != 0x97) & (follow != 0xB7)
    lead, follow = lead[letter], follow[letter]
    kind[lead] = kind[lead + 1] = _LETTER
    data[lead + 1] = np.where(follow < 0x9F, follow + 0x20, follow)
    kind[np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))] = _WHOLE

    inside = kind != _SPACE
    fresh = np.ones(len(data) + 1, bool)  # a word begins or a gap follows
    fresh[1:-1] = inside[1:] != inside[:-1]
    fresh[block.offsets] = True
    word = np.cumsum(fresh[:-1]) - 1
    odd = np.zeros(len(data) + 1, bool)
    odd[word[kind == _WHOLE]] = True
    odd = odd[word]
    data = np.where(odd, block.data, data)
    fresh[1:-1] |= ~odd[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT))

    bounds = np.flatnonzero(fresh)
    keep = inside[bounds[:-1]]
    starts, ends = bounds[:-1][keep], bounds[1:][keep]
    row = np.searchsorted(block.offsets, starts, side="right") - 1
    return data, ta.Spans(starts, ends, row, ta.span_hashes(data, starts, ends))


class WordCodec:
    """Encodes texts by their words' parts and remembers the ids of each part."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.visible = ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        """Start with no known part: their sorted hashes, and where and how many ids each has in the store."""
        self.hashes = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.store = np.zeros(0, "<u4")

    def whole(self, text: str) -> Tokens:
        """(id, start, end) of each token, encoded by the tokenizer in one go."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, *place) for i, place in zip(found.ids, found.offsets)]

    def encode(self, column: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        encoded, sizes = [], [np.zeros(1, np.int64)]
        for block in ta.blocks(column):
            ids, counts = self._block(block)
            encoded.append(ids)
            sizes.append(4 * counts)
        data = np.concatenate([np.zeros(0, "<u4"), *encoded])
        offsets = np.cumsum(np.concatenate(sizes))
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ).cast(pa.binary())

    def _block(self, block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block's rows one after the other, and how many each row has."""
        if not len(block.data):
            return np.zeros(0, "<u4"), np.zeros(block.rows, np.int64)
        data, parts = _parts(block)
        distinct, first, place = np.unique(parts.hashes, return_index=True, return_inverse=True)
        self._learn(data, parts, distinct, first)
        at = np.searchsorted(self.hashes, distinct)
        counts = self.counts[at][place]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        source = np.repeat(self.begins[at][place] - (ends - counts), counts) + np.arange(total)
        per_row = np.bincount(parts.row, weights=counts, minlength=block.rows).astype(np.int64)
        return self.store[source], per_row

    def _learn(self, data: np.ndarray, parts: ta.Spans, distinct: np.ndarray, first: np.ndarray) -> None:
        """Encode those of the distinct parts that are not yet known."""
        if len(self.hashes) > MAX_WORDS:
            self._forget()
        places = np.searchsorted(self.hashes, distinct)
        unknown = np.append(self.hashes, np.uint64(0))[places] != distinct
        fresh = np.flatnonzero(unknown | (places == len(self.hashes)))
        if not len(fresh):
            return
        spans = zip(parts.starts[first[fresh]].tolist(), parts.ends[first[fresh]].tolist())
        content = data.tobytes()
        encoded = [self._part(content[start:end]) for start, end in spans]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        places = places[fresh]
        self.hashes = np.insert(self.hashes, places, distinct[fresh])
        self.begins = np.insert(self.begins, places, len(self.store) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, places, counts)
        self.store = np.concatenate([self.store, np.fromiter(chain.from_iterable(encoded), "<u4")])

    def _part(self, part: bytes) -> list[int]:
        text = part.decode()
        if len(text) > LEAF_CHARS:
            return [token[0] for token in encode_tree(text, self.whole)]
        if _PLAIN.match(text):
            return [token.id for token in self.model.tokenize(text)]
        if _LATIN.match(text):
            return [token.id for token in self.model.tokenize(self.visible.pre_tokenize_str(text)[0][0])]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


# Parts that the merges apply to as they are, and those whose bytes are first shown as characters.
_PLAIN = re.compile(r"(?:[a-z]+|[0-9]|[!-&(-/:-@\[-`{-~]+)\Z")
_LATIN = re.compile("[a-zß-öø-ÿ]+\\Z")


@functools.cache
def codec(path: str) -> WordCodec:
    """One codec for each worker process and vocabulary file."""
    return WordCodec(path)


@functools.cache
def decoder(path: str) -> Callable[[bytes], str]:
    """Turns ids into the text that the tokenizer's own decoding gives, special tokens included."""
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.decoder is not None:
        return lambda ids: tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    names = [(tokenizer.id_to_token(i) or "").encode() for i in range(size)]
    return lambda ids: b" ".join(map(names.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()


def encode_tree(text: str, encode: Callable[[str], Tokens], leaf: int = LEAF_CHARS) -> Tokens:
    """Tokens of ``text``, its halves encoded apart and joined."""
    if len(text) <= leaf:
        return encode(text)
    middle = len(text) // 2
    left = encode_tree(text[:middle], encode, leaf)
    right = [(i, a + middle, b + middle) for i, a, b in encode_tree(text[middle:], encode, leaf)]
    return join(text, middle, left, right, encode)


def join(text: str, middle: int, left: Tokens, right: Tokens, encode: Callable[[str], Tokens]) -> Tokens:
    """Join the tokens of both sides of ``middle`` as if ``text`` had been encoded whole.

    A window around the join is encoded again. Where it shares a run of tokens with the left side and
    another with the right side, the sides are cut there; else the window doubles, at last to the whole
    text.
    """
    reach = WINDOW_CHARS
    while True:
        begin, end = max(0, middle - reach), min(len(text), middle + reach)
        window = [(i, a + begin, b + begin) for i, a, b in encode(text[begin:end])]
        if begin == 0 and end == len(text):
            return window
        head = _agreed(left, window, begin) if begin else (0, 0)
        tail = _agreed(right[::-1], window[::-1], end) if end < len(text) else (0, 0)
        if head and tail and head[1] + tail[1] <= len(window):
            return left[: head[0]] + window[head[1] : len(window) - tail[1]] + right[len(right) - tail[0] :]
        reach *= 2


# Tokens in a row that must be the same in both encodings.
_RUN = 3


def _agreed(side: Tokens, window: Tokens, edge: int) -> tuple[int, int] | None:
    """How many tokens of the side, and of the window, come up to the end of their first common run.

    Tokens at the window's own edge don't count, as the edge may have cut a longer one. The run must end
    with a character, since the bytes of one character can make several tokens.
    """
    places = {token: at for at, token in enumerate(side)}
    run, before = 0, None
    for at, token in enumerate(window[:-1]):
        there = places.get(token)
        if there is None or edge in token[1:]:
            run, before = 0, None
            continue
        run = run + 1 if before == there - 1 else 1
        before = there
        if run >= _RUN and (window[at + 1][1] >= token[2] or window[at + 1][2] <= token[1]):
            return there + 1, at + 1
    return None


def _encoded(docs: DataFrame, path: str) -> DataFrame:
    """Replace ``text`` by ``token_ids``."""
    names = [c for c in docs.columns if c != "text"] + ["token_ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in ta.portions(batches, len(names) - 1):
            ids = own.encode(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=names)

    ordered = docs.select(*[F.col(f"`{c}`") for c in names[:-1]], F.col("text").cast("string").alias("text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields[:-1]]
    return ordered.mapInArrow(encode, ", ".join([*fields, "token_ids binary"]))


def encode(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ``token_ids`` of every row: ids as little-endian unsigned 32-bit integers.

    ``path`` names the vocabulary file, which every worker must be able to read. Null text counts as
    empty and gives no ids. Long documents are cut in halves until each is short enough; all pieces are
    encoded in parallel, and the word that a cut may have split is encoded again from both its parts.
    Repeated rows are encoded alike, and no row is lost.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = F.char_length("text")
    short = _encoded(docs.where(size <= PIECE_CHARS), path)

    halvings = F.ceil(F.log2(size / PIECE_CHARS)).cast("int")
    pieces = F.pow(F.lit(2), halvings).cast("int")
    bound = lambda number: F.floor(number * size / F.col("pieces")).cast("int")
    cut = (
        docs.where(size > PIECE_CHARS)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("pieces", pieces)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("text", F.substring("text", bound(F.col("piece")) + 1, bound(F.col("piece") + 1) - bound(F.col("piece"))))
        .drop("pieces")
        .repartition("row", "piece")
    )
    # A piece is split at its first and last white space: what lies outside may be part of a word.
    space = "[ \\t-\\r]"
    head = F.regexp_extract("text", f"^[^ \\t-\\r]*+", 0)
    rest = F.substring(F.col("text"), F.char_length("head") + 1, F.char_length("text"))
    tail = F.regexp_extract("rest", f"(?<={space})[^ \\t-\\r]*+$", 0)
    body = F.substring(F.col("rest"), F.lit(1), F.char_length("rest") - F.char_length("tail"))
    parts = cut.withColumn("head", head).withColumn("rest", rest).withColumn("tail", tail).withColumn("text", body)
    encoded = _encoded(parts.withColumn("whole", F.col("rest") == "").drop("rest"), path)
    gathered = encoded.groupBy("doc_id", "row").agg(
        F.sort_array(F.collect_list(F.struct("piece", "head", "tail", "whole", "token_ids"))).alias("parts")
    )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            joined = [_join_pieces(parts, own) for parts in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(joined, pa.binary())], names=["doc_id", "token_ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return short.unionByName(gathered.select("doc_id", "parts").mapInArrow(fold, f"doc_id {id_type}, token_ids binary"))


def _join_pieces(parts: list[dict], own: WordCodec) -> bytes:
    """Ids of a document from its pieces in order."""
    done, words, open_word = [], [], ""
    for part in parts:
        open_word += part["head"]
        if not part["whole"]:
            done.append(part["token_ids"])
            words.append(open_word)
            open_word = part["tail"]
    between = own.encode(pa.array([*words, open_word])).to_pylist()
    return b"".join(x for pair in zip(between, [*done, b""]) for x in pair)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for, special tokens included."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = decoder(path)
        for batch in ta.portions(batches, at):
            texts = [turned(ids) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    at, names = encoded.columns.index("token_ids"), [*encoded.columns, "decoded"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields]
    return encoded.mapInArrow(turn, ", ".join([*fields, "decoded string"]))
