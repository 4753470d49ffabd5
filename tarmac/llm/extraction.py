"""Main text of web pages by differencing each page with its nearest neighbours by URL.

Pages of a host are brought together and sorted by path, so that neighbours
share their template. The text lines of neighbouring pages are aligned by their longest common
subsequence; lines that both have belong to the template and are deleted.
Markup says more where it is explicit: what lies in navigation, forms,
comments and the like never counts, and lines inside a declared article stay
even if a neighbour quotes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import HOT_KEYS, map_batches
from tarmac.sources.tables import read_table

# A tag ends before the next "<", so one left open is given up at once and stays text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?][^<>]*+>", re.S | re.I)
# Elements that begin and end a block of text.
_BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td "
                    "tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold the page's own text, whatever their place.
_NOISE = frozenset("nav aside form menu footer button dialog".split())
# Those of them that can't even hold the page's article.
_FIRM = frozenset("nav aside footer".split())
_NOISE_WORD = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|search|share|"
    r"sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])", re.I)
_NOISE_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?""" + _NOISE_WORD.pattern, re.I)
_CLASSES = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Class names and ids of lists of comments and of other pages, whose articles aren't the page's own.
_OTHERS = re.compile(
    r"(?:ads?|adverts?|advertisement|comments?|promo|related|replies|reply|sidebar|sponsored|teasers?)"
    r"(?:[-_](?:area|articles|box|items?|links|list|posts?|section|thread))?", re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Beyond this depth, which only broken pages reach, the inner half of the open elements ends.
MOST_NESTED = 500
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Where a line lies: outside any declared article, in a part of one whose name hints at noise, or in its text.
_OUTSIDE, _DOUBTFUL, _ARTICLE = range(3)
_MAIN_NAME = re.compile(r"""\brole\s*=\s*["']?main\b|\bitemprop\s*=\s*["']?articleBody\b""", re.I)


def _named_noise(name: str, attributes: str, place: int) -> tuple[bool, int]:
    """Whether an element's names make it noise, and the place of its text.

    Inside an article only a whole class name does, as words like "share" and
    "related" also name its subjects. A "header" there may hold the title.
    """
    if not attributes or name in _HEADINGS or name in ("html", "body", "article", "main"):
        return False, place
    if place == _OUTSIDE:
        return bool(_NOISE_NAME.search(attributes)), place
    classes = " ".join(m[1] or m[2] or m[3] or "" for m in _CLASSES.finditer(attributes)).split()
    if any(_NOISE_WORD.fullmatch(c) and c.lower() != "header" for c in classes):
        return True, place
    return False, _DOUBTFUL if name in _BLOCKS and any(map(_NOISE_WORD.search, classes)) else place


def _names_others(attributes: str) -> bool:
    return any(_OTHERS.fullmatch(n) for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split())


def text_lines(html: str) -> list[tuple[str, int]]:
    """The page's text blocks outside explicit noise, each with its place in or outside a declared article.

    White space within a block becomes one space. Elements left open end with
    the element around them. An article counts even if a wrapper of the whole
    layout is named after the sidebar or menu that it also holds.
    """
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    # Open elements: name, whether it is noise, the place of its text, whether articles in it are noise too.
    stack = [("", False, _OUTSIDE, False)]

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, stack[-1][2]))
        parts.clear()

    at = 0
    for token in _TOKEN.finditer(html):
        if not stack[-1][1]:
            parts.append(html[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            close_block()
        elif name == "br":
            parts.append(" ")
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            # A stray end tag doesn't close the article or noise around it.
            if depth and (name in _BLOCKS or not any(s[0] in _BLOCKS for s in stack[depth + 1:])):
                close_block() if stack[depth][1] != stack[depth - 1][1] else None
                del stack[depth:]
        elif name not in _VOID and not token[4].endswith("/"):
            if name in ("p", "li", "td", "tr", "dt", "dd", "option") and stack[-1][0] == name:
                stack.pop()
            if len(stack) > MOST_NESTED:
                del stack[MOST_NESTED // 2:]
            _, noise, place, firm = stack[-1]
            firm = firm or name in _FIRM or (bool(token[4]) and _names_others(token[4]))
            if place == _OUTSIDE and not firm and (name in ("article", "main") or _MAIN_NAME.search(token[4])):
                place, noise = _ARTICLE, False
            named, place = _named_noise(name, token[4], place)
            # A header inside the article holds its title; elsewhere it is the site's.
            own = name in _NOISE or (name == "header" and place == _OUTSIDE) or named or (firm and name == "article")
            if own and not noise:
                close_block()
            stack.append((name, noise or own, place, firm))
    if not stack[-1][1]:
        parts.append(html[at:])
    close_block()
    return lines


# Cells of the alignment table held at once, as bits.
MOST_CELLS = 1 << 26


def _lengths(x: np.ndarray, y: np.ndarray, steps: list | None = None) -> np.ndarray:
    """The length of a longest common subsequence of ``x`` and ``y[j:]`` for each j.

    ``steps`` receives, for each line of ``x`` from the last, the places where leaving it out loses nothing.
    """
    longest = np.zeros(len(y) + 1, dtype=np.int32)
    for value in x[::-1]:
        gain = np.where(y == value, longest[1:] + 1, longest[:-1])
        new = np.append(np.maximum.accumulate(gain[::-1])[::-1], 0).astype(np.int32)
        if steps is not None:
            steps.append(np.packbits(new == longest))
        longest = new
    return longest


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Marks the members of ``x`` in a longest common subsequence with ``y``."""
    kept = np.zeros(len(x), dtype=bool)
    if not len(x) or not len(y):
        return kept
    if len(x) > 1 and len(x) * len(y) > MOST_CELLS:
        # Too large for one table: both halves of x are aligned alone, with the parts of y that suit them best.
        half = len(x) // 2
        cut = int(np.argmax(_lengths(x[:half][::-1], y[::-1])[::-1] + _lengths(x[half:], y)))
        return np.concatenate([_common(x[:half], y[:cut]), _common(x[half:], y[cut:])])
    steps: list[np.ndarray] = []
    _lengths(x, y, steps)
    i = j = 0
    while i < len(x) and j < len(y):
        if np.unpackbits(steps[-1 - i][j >> 3:(j >> 3) + 1])[j & 7]:
            i += 1  # The rest is as long without this line.
        else:
            j += int(np.argmax(y[j:] == x[i])) + 1
            kept[i] = True
            i += 1
    return kept


def shared_lines(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of ``own`` are in a longest common subsequence of both arrays of line numbers.

    Lines that the other page lacks can't be in one and are left out first,
    as are the equal lines at both ends.
    """
    kept = np.zeros(len(own), dtype=bool)
    a, b = np.flatnonzero(np.isin(own, other)), np.flatnonzero(np.isin(other, own))
    x, y = own[a], other[b]
    size = min(len(x), len(y))
    head = int(np.argmin(np.append(x[:size] == y[:size], False)))
    tail = int(np.argmin(np.append(x[::-1][:size - head] == y[::-1][:size - head], False)))
    kept[a[:head]] = True
    kept[a[len(a) - tail:]] = True
    kept[a[head:len(a) - tail]] = _common(x[head:len(x) - tail], y[head:len(y) - tail])
    return kept


def _common_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _own_text(lines: list[tuple[str, int]], neighbour: list[tuple[str, int]] | None) -> str:
    """The page's lines without those it shares with its neighbour; a declared article keeps all but doubtful ones."""
    numbers: dict[str, int] = {}
    own = np.array([numbers.setdefault(t, len(numbers)) for t, _ in lines], dtype=np.int64)
    other = np.array([numbers.setdefault(t, len(numbers)) for t, _ in neighbour or ()], dtype=np.int64)
    shared = shared_lines(own, other)
    declared = any(place != _OUTSIDE for _, place in lines)
    # Pages with the same text throughout are copies of each other, not of a template.
    copies = neighbour is not None and shared.all()
    return "\n\n".join(t for (t, place), s in zip(lines, shared, strict=True)
                       if place == _ARTICLE or ((place == _DOUBTFUL or not declared) and (not s or copies)))


# Fewest pages, on average, in the groups that pages are dealt into.
GROUP_PAGES = 100


def _dealt(pages: DataFrame) -> DataFrame:
    """The pages with their host, path and ``part``: a run of the host's pages in order, ended by its neighbours' pages.

    Runs begin at pages picked by a hash, fewer than about ``HOT_KEYS`` of them
    in all, so that no task gets all of a large host. The first and last page
    of a run are also dealt to the run beside it, there with ``own`` false:
    every page meets both its neighbours, wherever the runs begin.
    """
    url = F.coalesce("url", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)).alias("host"),
                         F.regexp_extract(url, r"^[^/?#]*//[^/?#]*([^?#]*)", 1).alias("path"))
    place = F.struct("path", url.alias("url"), "page_id")
    apart = max(GROUP_PAGES, pages.count() // HOT_KEYS)
    starts = (keyed.filter(F.pmod(F.xxhash64("path", "url", "page_id"), F.lit(apart)) == 0)
              .groupBy("host").agg(F.collect_set(place).alias("starts")))
    run = F.when(F.col("starts").isNull(), 0).otherwise(F.size(F.filter("starts", lambda s: s <= F.col("place"))))
    placed = keyed.withColumn("place", place).join(F.broadcast(starts), "host", "left").withColumn("run", run)
    ends = placed.filter("starts is not null").groupBy("host", "run").agg(F.max("place").alias("end"))
    parts = F.array("run", F.when(F.array_contains("starts", F.col("place")), F.col("run") - 1),
                    F.when((F.col("place") == F.col("end")) & (F.col("run") < F.size("starts")), F.col("run") + 1))
    return (placed.join(F.broadcast(ends), ["host", "run"], "left")
            .select("page_id", "url", "html", "host", "path", "run", F.explode(F.array_compact(parts)).alias("part"))
            .withColumn("own", F.col("part") == F.col("run")).drop("run"))


def main_texts(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text, n_chars) per page; null or empty html gives an empty text.

    A page is compared with the one before or after it in the order of host
    and path, whichever shares more of its path. The only page of a host has
    none to compare with, and pages without a URL are not compared. How many
    pages or tasks there are has no influence on this.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                groups = zip(batch["host"].to_pylist(), batch["part"].to_pylist(), strict=True)
                yield from zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), groups, batch["path"].to_pylist(),
                               map(text_lines, (h or "" for h in batch["html"].to_pylist())), batch["own"].to_pylist(), strict=True)

        def packed(found: list[tuple]) -> pa.RecordBatch:
            ids, urls, texts = zip(*found, strict=True)
            return pa.record_batch([pa.array(ids, id_kind), pa.array(urls, pa.string()), pa.array(texts, pa.string()),
                                    pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

        before = page = None
        done: list[tuple] = []
        chars = 0
        for after in _with_last(rows()):
            if page is not None and page[5]:
                near = [p for p in (before, after) if p is not None and page[2][0] and p[2] == page[2]]
                best = max(near, key=lambda p: _common_prefix(p[3], page[3]), default=None)
                done.append((page[0], page[1], _own_text(page[4], best[4] if best else None)))
                chars += len(done[-1][2])
                if chars > 4_000_000:
                    yield packed(done)
                    done, chars = [], 0
            before, page = page, after
        if done:
            yield packed(done)

    id_kind = {"bigint": pa.int64(), "int": pa.int32()}.get(pages.schema["page_id"].dataType.simpleString(), pa.string())
    order = ["host", "part", "path", "url", "page_id"]
    return map_batches(_dealt(pages).repartition("host", "part").sortWithinPartitions(*order), extract,
                       f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars bigint")


def _with_last(rows: Iterator[tuple]) -> Iterator[tuple | None]:
    """The rows, then None, so that the last row is reached as one that has a successor."""
    yield from rows
    yield None


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, folder, "pages"))
