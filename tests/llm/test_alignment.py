"""Token alignment against whole-text tokenization, on odd texts made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarmac.llm import alignment, common
from tarmac.llm.token_store import default_tokenizer_file

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "one", " two  spaces ", "line\n\n  break\tof é ñ 中文 😀", "changed ▁ by one", "<s> <0x41> <|endoftext|> x", "it's 's a b",
         "tale of words " * 300, "tale of words " * 300, "x" * 5_000, "\r\n", "\x00 nul", "it's 's a b"]


def expected(texts):
    """Tokens, groups and links of whole texts, each tokenized in one go."""
    first = Tokenizer.from_file(default_tokenizer_file())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=PIECES)
    letters = {chr(c): b for b, c in enumerate(alignment.WordEncoder(first.to_str()).letters.tolist())}
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b), strict=True)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = ({end: i + 1 for i, end in enumerate(accumulate(map(len, side)))} for side in (a_bytes, b_bytes))
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            p, q = a_ends[end], b_ends[end]
            groups.append((a.ids[i:p], b[j:q]))
            i, j = p, q
        found.append((a.ids, b, groups, [(g[0][-1], g[1][-1]) for g in groups]))
    return found


def test_alignment_matches_whole_texts(spark, sf_small, monkeypatch):
    monkeypatch.setattr(common, "HOT_KEYS", 10)
    documents = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("text").collect()
    texts = [*TEXTS, *(r["text"] for r in documents)]
    frame = spark.createDataFrame([(i, t, 1, b"x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int, digest binary")
    found = {r["doc_id"]: r for r in alignment.align_documents(frame, default_tokenizer_file(), PIECES).collect()}
    wanted = expected(texts)
    counts = Counter(link for *_, links in wanted for link in links)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(found) == len(texts)
    for i, (a, b, groups, links) in enumerate(wanted):
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(groups), len(links)), i
        assert r["groups_sha256"] == (sha256(text.encode()).hexdigest() if text else ""), i
        assert r["n_best"] == sum(counts[x] == highest[x[1]] for x in links), i
        assert r["count_sum"] == sum(counts[x] for x in links), i
    _, links = alignment.aligned_texts(frame, default_tokenizer_file(), PIECES)
    assert {(r["first_id"], r["second_id"]): r["n"] for r in links.collect()} == counts


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.align_documents(frame, default_tokenizer_file(), PIECES).count() == 0


@pytest.mark.parametrize("hot_keys", [1, 3, 1_000])
def test_hot_keys_join_like_others(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(common, "HOT_KEYS", hot_keys)
    rows = spark.range(100).select((F.sqrt("id").cast("int") % 4).alias("k"), F.col("id").alias("v"))
    table = rows.groupBy("k").agg(F.count("*").alias("n"))
    assert sorted(common.join_by_key(rows, table, "k", "n").select("v").collect()) == sorted(rows.select("v").collect())
