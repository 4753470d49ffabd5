"""Secret scanning with a trigram index that rules out documents before any regular expression runs.

From each rule's pattern a Boolean query over trigrams is derived: trigrams
that every match must contain. Each batch of documents gets an inverted index
from those trigrams to the documents that hold them; a rule's query combines
these postings, and only the remaining candidates are searched with the
pattern itself. A pattern without mandatory trigrams is run on every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as C
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import map_batches, read_documents, text_rows


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs shorter than the limit would be dropped, so the pattern skips them itself.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
# Published token formats of common services.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("repo_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    # Starts only where a run of such characters does, so that a long run is read once.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + TOKEN_RULES

# A query is True (no condition), a trigram, or ("and" | "or", queries).
Query = bool | bytes | tuple
_MAX_STRINGS = 32


def _both(*queries: Query) -> Query:
    parts = [q for q in queries if q is not True]
    return True if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))


def _either(*queries: Query) -> Query:
    return True if True in queries else queries[0] if len(queries) == 1 else ("or", tuple(queries))


def _needs(strings: set[str]) -> Query:
    """What a text must hold if it contains one of ``strings``, ignoring case."""
    options = []
    for s in sorted(strings):
        raw = s.lower().encode()
        options.append(_both(*dict.fromkeys(raw[i:i + 3] for i in range(len(raw) - 2))))
    return _either(*options)


def _analyse(parsed) -> tuple[set[str] | None, Query]:
    """All strings a pattern part can match, if few, and the query for what lies outside them."""
    exact: set[str] = {""}
    query: Query = True
    whole = True

    def join(strings: set[str] | None, inner: Query) -> None:
        nonlocal exact, query, whole
        query = _both(query, inner)
        if strings is not None and len(exact) * len(strings) <= _MAX_STRINGS:
            exact = {a + b for a in exact for b in strings}
        else:
            query = _both(query, _needs(exact))
            whole = False
            exact = {""} if strings is None else strings

    for kind, value in parsed:
        if kind is C.LITERAL:
            join({chr(value).lower()}, True)
        elif kind is C.IN and all(k is C.LITERAL for k, _ in value):
            join({chr(v).lower() for _, v in value}, True)
        elif kind is C.SUBPATTERN:
            join(*_analyse(value[-1]))
        elif kind is C.BRANCH:
            parts = [_analyse(p) for p in value[1]]
            if all(s is not None for s, _ in parts):
                join(set().union(*(s for s, _ in parts)), _either(*(q for _, q in parts)))
            else:
                join(None, _either(*(_both(q, _needs(s or {""})) for s, q in parts)))
        elif kind in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT):
            least, most, item = value
            strings, inner = _analyse(item)
            if strings is not None and least == most and len(strings) ** least <= _MAX_STRINGS:
                for _ in range(least):
                    join(strings, inner)
            elif strings is not None and (least, most) == (0, 1):
                join(strings | {""}, True)
            else:
                join(None, _both(inner, _needs(strings or {""})) if least else True)
        elif kind not in (C.AT, C.ASSERT, C.ASSERT_NOT):
            join(None, True)
    return (exact, query) if whole else (None, _both(query, _needs(exact)))


def trigram_query(pattern: str) -> Query:
    """The Boolean trigram query that every text with a match of ``pattern`` satisfies."""
    strings, query = _analyse(_parser.parse(pattern, re.ASCII))
    return _both(query, _needs(strings or {""}))


def _trigrams(query: Query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set() if query is True else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Postings of chosen trigrams over a batch of lower-cased UTF-8 texts."""

    def __init__(self, trigrams: list[bytes]):
        self.trigrams = trigrams
        self.rows = {t: i for i, t in enumerate(trigrams)}
        self.slots = np.zeros(1 << 24, dtype=np.uint8 if len(trigrams) < 256 else np.uint16)
        for t, i in self.rows.items():
            self.slots[int.from_bytes(t, "big")] = i + 1

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """A row of flags per trigram, a column per text."""
        held = np.zeros((len(self.trigrams), len(texts)), dtype=bool)
        # Two separators keep a trigram from spanning texts.
        data = np.frombuffer(b"\0\0".join(texts).lower(), dtype=np.uint8).astype(np.int32)
        if len(data) > 2:
            slots = self.slots[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
            places = np.flatnonzero(slots)
            starts = np.cumsum([0] + [len(t) + 2 for t in texts[:-1]])
            held[slots[places] - 1, np.searchsorted(starts, places, "right") - 1] = True
        return held

    def matches(self, query: Query, held: np.ndarray) -> np.ndarray:
        if query is True:
            return np.ones(held.shape[1], dtype=bool)
        if isinstance(query, bytes):
            return held[self.rows[query]]
        combine = np.logical_and if query[0] == "and" else np.logical_or
        return combine.reduce([self.matches(q, held) for q in query[1]])


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row (doc_id, spans) per document with every secret found in its whole text.

    ``spans`` is an array of (kind, start, end) in code points, end exclusive,
    ordered by start, then by the rules' order. Matches of one rule do not
    overlap. A null text is empty and has none.
    """
    queries = [trigram_query(r.pattern) for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(sorted(set().union(*map(_trigrams, queries))))
        patterns = [re.compile(r.pattern, re.ASCII) for r in rules]
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            held = index.postings([t.encode() for t in texts])
            found: list[list] = [[] for _ in texts]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                for i in np.flatnonzero(index.matches(query, held)):
                    found[i] += [(m.start(), order, m.end()) for m in pattern.finditer(texts[i])
                                 if len(m[rule.group]) >= rule.min_chars]
            spans = [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(f)] for f in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(text_rows(docs), scan,
                       f"doc_id {id_type}, spans array<struct<kind:string,start:int,`end`:int>>")


def span_list(spans, kinds: list[str] | None = None):
    """Spans as text, kind:start:end joined by commas, optionally only those of some kinds."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and all spans."""
    base = [r.kind for r in BASE_RULES]
    found = secrets(read_documents(spark, folder))
    counts = [span_count("spans", k).alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("spans"), base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
