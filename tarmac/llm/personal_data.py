"""Finding personal data with Spark expressions only.

Regular expressions propose spans, checksums confirm those kinds that have
one (Luhn for cards, mod 97 for bank accounts), and words near a span raise or
lower its score. Basic kinds are always reported; the further kinds only when
their score is high enough.

The patterns never scan a character twice: where a plain pattern would try
again inside a run of characters that has already failed, a look-behind lets a
match start only where the run does (or, ``\\G``, where the last match ended).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read_documents

# Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
SPANS_AT_ONCE = 200


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(match: Column) -> Column:
    """The Luhn check over the digits of ``match``."""
    digits = _digits(match)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int")
        twice = (F.length(digits) - i) % 2 == 1
        return total + F.when(twice, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """The bank account check: country and check digits last, letters as 10 to 35, remainder 1."""
    turned = F.concat(F.substr(match, F.lit(5)), F.substr(match, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        c = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(c > 57, rest * 100 + c - 55).otherwise(rest * 10 + c - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _small_parts(match: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: pattern, validator, score without context, and context words.

    ``needs`` is a cheap pattern found in every text with a match.
    """

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    near: str
    against: str = "(?!)"
    least: float = 0.0


BASE_KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.8, "(?i)mail|contact|write"),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.5,
         r"(?i)\bip\b|address|host|server", "(?i)version|release"),
    # 16 to 19 digits with single separators; longer and shorter chains of digits are no cards.
    Kind("card", "[0-9]", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", passes_luhn, 0.7,
         "(?i)card|visa|master|credit|pay", "(?i)order|invoice|tracking|isbn"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), 0.7,
         "(?i)phone|tel|call|mobile|fax"),
)
MORE_KINDS = (
    Kind("iban", "[0-9]", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])", passes_mod97, 0.8,
         "(?i)iban|account|bank", "(?i)order|tracking", least=0.5),
    Kind("social_security", "[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "(?i)ssn|social security", least=0.5),
)
KINDS = BASE_KINDS + MORE_KINDS


def _spans(kind: Kind, matches: Column, between: Column) -> Column:
    """Valid matches with their places; ``between`` are the texts before, between and after them."""
    def add(state: Column, i: Column) -> Column:
        match = F.get(matches, i)
        start = state["at"] + F.length(F.get(between, i))
        around = F.concat_ws("\n", F.right(F.get(between, i), F.lit(CONTEXT_CHARS)),
                             F.left(F.get(between, i + 1), F.lit(CONTEXT_CHARS)))
        score = (F.lit(kind.score) + F.when(around.rlike(kind.near), 0.2).otherwise(0.0)
                 - F.when(around.rlike(kind.against), 0.3).otherwise(0.0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"),
                        (start + F.length(match)).alias("end"), F.round(score, 2).alias("score"))
        fits = kind.valid(match) & (score >= kind.least)
        return F.struct((start + F.length(match)).alias("at"),
                        F.when(fits, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    def add_some(state: Column, first: Column) -> Column:
        steps = F.sequence(first, F.least(first + SPANS_AT_ONCE, F.size(matches)) - 1)
        some = F.aggregate(steps, F.struct(state["at"].alias("at"), none.alias("found")), add)
        # An array of one element gives its lambda a value computed once.
        return F.aggregate(F.array(some), state, lambda old, new: F.struct(
            new["at"].alias("at"), F.concat(old["found"], new["found"]).alias("found")))

    none = F.expr("cast(array() as array<struct<kind:string,start:int,`end`:int,score:double>>)")
    # Every added span copies those before it, so they are gathered in short arrays first.
    firsts = F.sequence(F.lit(0), F.size(matches) - 1, F.lit(SPANS_AT_ONCE))
    return F.when(F.size(matches) == 0, none).otherwise(
        F.aggregate(firsts, F.struct(F.lit(0).alias("at"), none.alias("found")), add_some, lambda s: s["found"]))


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row (doc_id, spans) per document with all personal data in its whole text.

    ``spans`` is an array of (kind, start, end, score) in code points, end
    exclusive, in the order of ``kinds``, then by start. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.expr("cast(array() as array<string>)")
    parts = []
    for k in kinds:
        found = F.when(text.rlike(k.needs), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(none)
        parts += [found.alias(f"{k.name}_matches"),
                  F.when(F.size(found) > 0, F.split(text, k.pattern, -1)).alias(f"{k.name}_between")]
    # Exploding a single element makes the matches a real column, computed once for all its uses.
    matched = docs.select("doc_id", F.explode(F.array(F.struct(*parts))).alias("m"))
    return matched.select("doc_id", F.concat(*[
        _spans(k, F.col(f"m.{k.name}_matches"), F.col(f"m.{k.name}_between")) for k in kinds]).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the basic kinds, and all spans."""
    names = [k.name for k in BASE_KINDS]
    basic = F.filter("spans", lambda s: s["kind"].isin(names))
    return personal_data(read_documents(spark, folder)).select(
        "doc_id", *[_count(n) for n in names], F.sha2(span_list(basic), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))
