"""Language identification by words first, and by ever shorter character n-grams for unseen words.

The model knows how frequent the common words of each language are. A text
adds up the log frequencies of its words under every language. A word that no
language knows is looked up by its character n-grams: the longest length at which
any is known decides. The language with the highest sum is predicted.

The model is fitted on a bounded number of labelled documents per language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import Remembered, map_batches, read_documents, text_rows

# Labelled documents drawn per language, about; most languages learnt, those with most documents first.
SAMPLE_DOCUMENTS = 2_000
MOST_LANGUAGES = 500
# Most frequent words kept per language, met at least this often.
WORDS = 20_000
MIN_COUNT = 2
LONGEST = 5
# Added to every count, so that no language rules a word out.
SMOOTHING = 0.1
# Words beyond this many don't make a prediction any surer, as those of one text depend on each other.
SURE_WORDS = 20
KNOWN_WORDS = 200_000
UNDETERMINED = "und"
_NO_LETTERS = r"[^\p{L}\p{M}]+"


def words_of(texts: pa.Array) -> pa.ListArray:
    """Lower-cased runs of letters; there may be empty ones at the ends."""
    return pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), _NO_LETTERS)


def n_grams(word: str, size: int) -> list[str]:
    """The stretches of ``size`` characters in a word whose ends are marked; size 1 leaves the marks out."""
    marked = f"_{word}_" if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies per language of words, and of character n-grams by length."""

    def __init__(self, languages: list[str], counts: dict[str, np.ndarray]):
        """``counts`` gives for each word how often every language has it."""
        self.languages = languages
        self.words = self._frequencies(counts)
        self.grams = []
        for size in range(1, LONGEST + 1):
            sums: defaultdict = defaultdict(lambda: np.zeros(len(languages)))
            for word, often in counts.items():
                for gram in n_grams(word, size):
                    sums[gram] += often
            self.grams.append(self._frequencies(sums))

    def _frequencies(self, counts: dict[str, np.ndarray]) -> dict[str, bytes]:
        if not counts:
            return {}
        table = np.array(list(counts.values()), float)
        shares = (table + SMOOTHING) / (table.sum(axis=0) + SMOOTHING * len(table))
        return dict(zip(counts, map(np.ndarray.tobytes, np.log(shares)), strict=True))

    def scores(self, word: str) -> bytes:
        """The word's log frequency in each language, as doubles."""
        if word in self.words:
            return self.words[word]
        for size in range(LONGEST, 0, -1):
            known = [found for g in n_grams(word, size) if (found := self.grams[size - 1].get(g))]
            if known:
                # Long runs of letters, as in scripts that don't part words, count as several words.
                return (np.frombuffer(b"".join(known)).reshape(len(known), -1).sum(axis=0) / size).tobytes()
        return bytes(8 * len(self.languages))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = words_of(batch["text"])
        lang = batch["lang"].take(pc.list_parent_indices(words))
        counts = pa.table({"lang": lang, "word": words.flatten()}).group_by(["lang", "word"]).aggregate([([], "count_all")])
        yield from counts.rename_columns(["lang", "word", "n"]).filter(pc.field("word") != "").to_batches()


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit on the documents' text and lang; those without either are left out.

    ``SAMPLE_DOCUMENTS`` bounds the documents read per language, and ``WORDS``
    with ``MOST_LANGUAGES`` what reaches the driver.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    rate = F.least(F.lit(1.0), SAMPLE_DOCUMENTS / F.col("count"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(sizes), "lang").filter(draw < rate).select("lang", "text")
    common = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    found = (map_batches(sample, _count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= MIN_COUNT).withColumn("place", F.row_number().over(common)).filter(F.col("place") <= WORDS)
             .select("lang", "word", "n").orderBy("lang", "word").toArrow())
    languages = sorted(set(found["lang"].to_pylist()))
    counts: defaultdict = defaultdict(lambda: np.zeros(len(languages)))
    places = {lang: i for i, lang in enumerate(languages)}
    for lang, word, n in zip(*(c.to_pylist() for c in found.columns), strict=True):
        counts[word][places[lang]] = n
    return LanguageModel(languages, dict(counts))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row (doc_id, lang_pred, score) per document, from nothing but its text.

    ``score`` is the prediction's probability if all languages were equally
    common. A text that is null or has no letter is ``und`` with score 0, as are all if no language was learnt.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shipped.value
        scores = Remembered(KNOWN_WORDS, lambda words: list(map(own.scores, words)))
        for batch in batches:
            words = words_of(batch["text"])
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            table = np.frombuffer(b"".join(scores(distinct)), float).reshape(len(distinct), -1)
            is_word = np.array([w != "" for w in distinct], bool)
            place, text = np.asarray(coded.indices), np.asarray(pc.list_parent_indices(words))
            place, text = place[is_word[place]], text[is_word[place]]
            sizes = np.bincount(text, minlength=batch.num_rows)
            sums = np.array([np.bincount(text, column[place], batch.num_rows) for column in table.T]).reshape(-1, batch.num_rows).T
            sums *= np.minimum(1, SURE_WORDS / np.maximum(sizes, 1))[:, None]
            known = (sizes > 0) & bool(own.languages)
            best = np.argmax(sums, axis=1) if own.languages else np.zeros(batch.num_rows, int)
            chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1) if own.languages else np.zeros(batch.num_rows)
            names = np.array([*own.languages, UNDETERMINED], object)
            yield pa.record_batch([batch["doc_id"], pa.array(names[np.where(known, best, -1)], pa.string()),
                                   pa.array(np.where(known, chance, 0.0))], ["doc_id", "lang_pred", "score"])

    shipped = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(text_rows(docs), predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of all documents with a model learnt from those that aren't held out.

    ``held_out`` is a condition on doc_id.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    return identify_languages(read_documents(spark, folder), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
