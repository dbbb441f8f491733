"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a column expression. A pattern's matches are set off by a mark, the text is split at the
mark, and the pieces' lengths give each match's place, so one pass of the pattern finds all spans.
Patterns are written so that a long run of digits or letters is read once: loops never give characters
back, and a match begins inside a run only where the one before it ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

# A code point that Unicode reserves for internal use; in a text it is read as its neighbour.
_MARK, _OTHER = "￿", "￾"
# Characters before a span in which context words count.
CONTEXT = 40
# Score from which a span is reported.
MIN_SCORE = 0.5

_LOCAL = "[A-Za-z0-9._%+-]"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, what a text must hold to be searched, and its scores."""

    name: str
    pattern: str
    hint: str | None
    score: float
    context: str


KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, "ip|address|host|server"),
    # Whole runs of digits only, so that other numbers need no checksum.
    Kind("card", _CARD, None, 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", None, 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, "ssn|social|security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97, letters counting from 10."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return found.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return passes_luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """An array cut into about as many blocks as each block has elements.

    Each step of an aggregation copies what it has gathered. Gathering per block keeps the results of a text
    with very many matches from being copied whole for each of them.
    """

    def cut(whole: Column) -> Column:
        width = F.greatest(F.lit(64), F.ceil(F.sqrt(F.size(whole))).cast("int"))
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), width)
        return _let(width, lambda w: F.transform(starts, lambda start: F.slice(whole, start, w)))

    return _let(values, cut)


def _starts(sizes: Column) -> Column:
    """Where each of the pieces of the given sizes begins, if they follow each other from 0."""
    add = lambda places, size: F.concat(places, F.array(F.element_at(places, -1) + size))
    total = lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)

    def within(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda places, block: add(places, total(block)))
        places = lambda begins: lambda block, i: F.aggregate(
            block, F.array(begins[i]), add, lambda found: F.slice(found, F.lit(1), F.size(block))
        )
        return _let(begins, lambda begins: F.flatten(F.transform(blocks, places(begins))))

    return _let(_blocks(sizes), within)


def _matches(pieces: Column) -> Column:
    """Every second piece as (found, start, before): the match, its place and the last characters before it."""

    def described(starts: Column) -> Callable[[Column, Column], Column]:
        return lambda piece, i: F.when(
            i % 2 == 1,
            F.struct(
                piece.alias("found"),
                starts[i].alias("start"),
                F.right(F.get(pieces, i - 1), F.lit(CONTEXT)).alias("before"),
            ),
        )

    found = _let(_starts(F.transform(pieces, F.char_length)), lambda starts: F.transform(pieces, described(starts)))
    return F.filter(found, lambda m: m.isNotNull())


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind as an array of (kind, start, end, score), in order of start."""
    pieces = F.split(F.regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}"), _MARK)
    matches = _let(pieces, _matches)
    nearby = lambda m: F.when(m["before"].rlike(f"(?i){kind.context}"), 0.3).otherwise(0.0)
    scored = F.transform(
        F.filter(matches, lambda m: _confirmed(kind.name, m["found"])),
        lambda m: F.struct(
            F.lit(kind.name).alias("kind"),
            m["start"].alias("start"),
            (m["start"] + F.char_length(m["found"])).alias("end"),
            F.least(F.lit(1.0), F.lit(kind.score) + nearby(m)).alias("score"),
        ),
    )
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
    wanted = F.filter(scored, lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.contains(kind.hint), wanted).otherwise(none) if kind.hint else wanted


def with_spans(docs: DataFrame, column: str = "pii_spans") -> DataFrame:
    """Add the array of (kind, start, end, score) of all personal data in ``text``.

    Places count code points from 0, ends are exclusive, kinds follow ``KINDS`` and then the start.
    Spans of one kind never overlap; those of different kinds may. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = F.when(text.contains(_MARK), F.replace(text, F.lit(_MARK), F.lit(_OTHER))).otherwise(text)
    return docs.withColumn(column, F.concat(*[_spans(plain, kind) for kind in KINDS]))


def listed(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as comma-joined ``kind:start:end``, of the given kinds or of all."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; all other columns stay.

    Where spans of different kinds overlap, the part not yet replaced gets the later one's name.
    """
    spans = "pii spans of the text"
    ordered = F.array_sort(
        F.transform(F.col(spans), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    )
    state_of = lambda at, done: F.struct(at.alias("at"), done.alias("done"))

    def add_block(state: Column, block: Column) -> Column:
        """Replace the spans of one block within the part of the text that they reach into."""
        begin = state["at"]
        end = F.greatest(begin, F.array_max(F.transform(block, lambda s: s["end"])))

        def replace(part: Column) -> Column:
            def step(inner: Column, span: Column) -> Column:
                between = F.substring(part, inner["at"] - begin + 1, F.greatest(span["start"] - inner["at"], F.lit(0)))
                name = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                longer = state_of(span["end"], F.concat(inner["done"], between, name))
                return F.when(span["end"] > inner["at"], longer).otherwise(inner)

            return F.aggregate(block, state_of(begin, F.lit("")), step)

        part = F.substring(F.col("text"), begin + 1, end - begin)
        return _let(_let(part, replace), lambda r: state_of(r["at"], F.concat(state["done"], F.array(r["done"]))))

    rest = lambda s: F.concat(F.array_join(s["done"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    begin = state_of(F.lit(0), F.expr("cast(array() as array<string>)"))
    clean = F.when(F.size(spans) > 0, F.aggregate(_blocks(ordered), begin, add_block, rest)).otherwise(F.col("text"))
    return with_spans(docs, spans).withColumn("text", clean).drop(spans)
