"""Personal data in texts, found and masked with SQL functions alone.

Regular expressions propose spans. Validators confirm them: the Luhn sum of a
card number, the remainder modulo 97 of an account number, the parts of an
address. Every confirmed span has a score, which words close to it can
raise; kinds that are ambiguous by themselves need such a word to be reported.

The patterns start only where a match can begin and never go back over what
they have read, so the time for a text grows with its length alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
#: So many matches, of two characters at least, fill the context.
CONTEXT_PARTS = CONTEXT_CHARS // 2
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5
BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count(match: Column, least: int, most: int) -> Column:
    return F.length(_digits(match)).between(least, most)


def passes_luhn(match: Column) -> Column:
    """Whether the digits of a card number, every second one doubled from the right, add up to a multiple of ten."""
    digits = F.filter(F.split(F.reverse(_digits(match)), ""), lambda d: d != "")
    parts = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(parts, F.lit(0), lambda total, part: total + part) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether an international account number, its first four characters moved to the end, leaves 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.filter(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""), lambda c: c != "")
    value = F.transform(moved, lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(value, F.lit(0), lambda rest, v: F.when(v < 10, rest * 10 + v).otherwise(rest * 100 + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: where it may be, what confirms it, and how sure a confirmed span is."""

    name: str
    hint: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


#: Length of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])" for length, codes in IBAN_LENGTHS.items())
#: Of other countries: without spaces, in groups of four with a shorter last one, or as far as it goes.
_OTHER_IBAN = "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+|(?: ?[A-Z0-9]){11,30}+)(?![A-Za-z0-9])"
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"
#: The first four are always reported when confirmed; the order breaks ties of the start.
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7, "mail|contact|write"),
    # A leading zero run may hide the last digits of a part, so a part of zeros alone is allowed for.
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^(?:{_PART}|0++)(?:\.(?:{_PART}|0++)){{3}}$"), 0.6, r"\bip\b|address|host|server"),
    Kind("card", "", "[0-9](?:[ -]?[0-9])++", lambda m: F.when(_digit_count(m, 12, 19), passes_luhn(m)).otherwise(False), 0.7, "card|visa|credit|pay"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: _digit_count(m, 9, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", "", rf"(?<![A-Za-z0-9])(?:{_IBAN}|{_OTHER_IBAN})", passes_mod97, 0.7, "iban|account|bank"),
    Kind("national_id", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security|national id"),
    Kind("secret", "", r"(?i)\b(?:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?[A-Za-z0-9_/+.-]{8,}+", lambda m: F.lit(True), 0.7, "login|user|key"),
)
BASE_KINDS = tuple(k.name for k in KINDS[:4])


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _proposed(text: Column, kind: Kind) -> Column:
    """The text in parts: what lies before a match, the match (null in the last part), and whether words close to it explain it."""
    words = F.lower(text).rlike(kind.context)
    found = F.struct(F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"), words.alias("words"))

    def explained(part: Column) -> Column:
        return F.lower(part).rlike(kind.context)

    def parts(found: Column) -> Column:
        joined = F.zip_with(found["before"], found["matches"], lambda b, m: F.concat(b, F.coalesce(m, F.lit(""))))
        ends = _bound(joined, lambda j: F.struct(
            F.transform(j, lambda p: F.substring(p, 1, CONTEXT_CHARS)).alias("first"), F.transform(j, lambda p: F.substring(p, -CONTEXT_CHARS, CONTEXT_CHARS)).alias("last"),
        ))

        def part(ends: Column, before: Column, i: Column) -> Column:
            earlier = F.slice(ends["last"], F.greatest(i - CONTEXT_PARTS, F.lit(0)) + 1, F.least(i, F.lit(CONTEXT_PARTS)))
            left = F.substring(F.concat(F.array_join(earlier, ""), before), -CONTEXT_CHARS, CONTEXT_CHARS)
            right = F.substring(F.array_join(F.slice(ends["first"], i + 2, CONTEXT_PARTS), ""), 1, CONTEXT_CHARS)
            near = F.when(found["words"], explained(left) | explained(right)).otherwise(False)
            return F.struct(before.alias("before"), F.get(found["matches"], i).alias("match"), near.alias("near"))

        return _bound(ends, lambda e: F.transform(found["before"], lambda b, i: part(e, b, i)))

    return _bound(found, parts)


def _may_hold(text: Column, kind: Kind) -> Column:
    return F.contains(text, F.lit(kind.hint)) & text.rlike(kind.pattern) if kind.hint else text.rlike(kind.pattern)


def _score(kind: Kind, near: Column) -> Column:
    return F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)


def _located(found: Column) -> Column:
    """Adds up the lengths of stretches and matches to starts and ends, block by block to stay linear in their number."""
    kinds = "array<struct<start:bigint,end:bigint,confirmed:boolean,score:double>>"
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")), lambda b: F.slice(found, b * BLOCK + 1, BLOCK))

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    none = F.array().cast(kinds)

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["gap"]
        end = start + part["length"]
        return state(end, F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), part["confirmed"].alias("confirmed"), part["score"].alias("score")))))

    def add_block(so_far: Column, block: Column) -> Column:
        inside = F.aggregate(block, state(so_far["at"], none), add)
        return state(inside["at"], F.concat(so_far["spans"], inside["spans"]))

    return F.when(F.size(found) > 0, F.aggregate(blocks, state(F.lit(0).cast("bigint"), none), add_block)["spans"]).otherwise(none)


def _reported(found: Column, place: int, name: str) -> Column:
    sure = F.filter(_located(found), lambda s: s["confirmed"] & (s["score"] >= LEAST_SCORE))
    return F.transform(sure, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(name).alias("kind"), s["score"].alias("score")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id and spans, an array of (start, place, end, kind, score).

    Starts and ends count code points, the end exclusive. Spans are in order of
    their start, then of ``KINDS``; spans of different kinds may overlap. A null
    or empty text has none. Repeated rows are searched for each row; other
    columns are ignored.
    """
    found = docs.select("doc_id", _proposals().alias("found"))
    return found.select("doc_id", _spans(F.col("found")).alias("spans"))


def _proposals() -> Column:
    """What each kind's expression matches in ``text``, one field for each kind."""
    text = F.coalesce("text", F.lit(""))

    def proposals(kind: Kind) -> Column:
        part = F.transform(F.filter(_proposed(text, kind), lambda p: p["match"].isNotNull()), lambda p: F.struct(
            F.length(p["before"]).cast("bigint").alias("gap"), F.length(p["match"]).cast("bigint").alias("length"),
            F.coalesce(kind.confirmed(p["match"]), F.lit(False)).alias("confirmed"), _score(kind, p["near"]).alias("score"),
        ))
        return F.when(_may_hold(text, kind), part).otherwise(F.array()).alias(kind.name)

    return F.struct(*map(proposals, KINDS))


def _spans(found: Column) -> Column:
    return F.array_sort(F.concat(*(_reported(found[kind.name], place, kind.name) for place, kind in enumerate(KINDS))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by its kind in brackets; all other columns stay as they are.

    Spans are found once, on the text as it came. Those that overlap are replaced
    together, by the kind of the first, so no part of any stays.
    """
    found = docs.select(F.struct("*").alias("row"), _proposals().alias("found"))
    text = F.col("row")["text"]
    masked = _bound(_merged(_spans(F.col("found"))), lambda spans: F.when(F.size(spans) > 0, _replaced(text, spans)).otherwise(text))
    return found.select(*((masked if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns))


def _merged(spans: Column) -> Column:
    """Overlapping spans joined to (start, end, kind), block by block to stay linear in their number."""
    kinds = "array<struct<start:bigint,end:bigint,kind:string>>"
    none = F.array().cast(kinds)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / BLOCK).cast("int")), lambda b: F.slice(spans, b * BLOCK + 1, BLOCK))

    def state(last: Column, done: Column) -> Column:
        return F.struct(last.alias("last"), done.alias("done"))

    def add(so_far: Column, span: Column) -> Column:
        last = so_far["last"]
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        fresh = F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))
        overlaps = span["start"] < last["end"]
        return state(F.when(overlaps, joined).otherwise(fresh), F.when(overlaps, so_far["done"]).otherwise(F.concat(so_far["done"], F.array(last))))

    def add_block(so_far: Column, block: Column) -> Column:
        inside = F.aggregate(block, state(so_far["last"], none), add)
        return state(inside["last"], F.concat(so_far["done"], inside["done"]))

    # The first state is an empty span before the text; it is dropped again.
    before = F.struct(F.lit(-1).cast("bigint").alias("start"), F.lit(-1).cast("bigint").alias("end"), F.lit("").alias("kind"))
    joined = F.aggregate(blocks, state(before, none), add_block, lambda s: F.concat(s["done"], F.array(s["last"])))
    return F.when(F.size(spans) > 0, F.slice(joined, 2, F.size(spans))).otherwise(none)


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each span replaced. Each block of spans works on its own part of the text, so long texts are not read from their start each time."""
    first_of = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / BLOCK).cast("int"))

    def end_before(i: Column) -> Column:
        return F.coalesce(F.get(spans, i - 1)["end"], F.lit(0).cast("bigint"))

    def block(b: Column) -> Column:
        own, start = F.slice(spans, b * BLOCK + 1, BLOCK), end_before(b * BLOCK)
        part = F.substring(text, (start + 1).cast("int"), (F.element_at(own, -1)["end"] - start).cast("int"))
        return _bound(F.struct(part.alias("text"), own.alias("own"), start.alias("start")), lambda held: F.array_join(F.transform(held["own"], lambda span, i: F.concat(
            _between(held["text"], F.coalesce(F.get(held["own"], i - 1)["end"], held["start"]) - held["start"], span["start"] - held["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"),
        )), ""))

    rest = F.substring(text, (F.element_at(spans, -1)["end"] + 1).cast("int"), F.length(text))
    return F.concat(F.array_join(F.transform(first_of, block), ""), rest)


def _between(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the spans of the four base kinds."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in BASE_KINDS]
    base = F.filter("spans", lambda s: s["place"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
