"""Aligned tokens against a comparison of all token ends, text by text; the texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from feedlane.llm import alignment

WORDS = "the cat naïve 東京 résumé 12345 don't </s> <|endoftext|> 👩‍🚀 internationalisation x".split()


@pytest.fixture(scope="module")
def vocabularies():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def expected(rows, vocabularies):
    """Whole texts through both tokenizers, and every pair of tokens compared."""
    tokens = alignment.TokenPairs(*vocabularies)
    first = Tokenizer.from_str(vocabularies[0])
    first.encode_special_tokens = True
    found, links = [], Counter()
    for doc_id, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = tokens.second.encode(text) if text else []
        sides = []
        for ids, table in ((a, tokens.bytes_a), (b, tokens.bytes_b)):
            raw = b"".join(table[i] for i in ids)
            at, ends = 0, []
            for i in ids:
                at += len(table[i])
                ends.append((at, i))
            sides.append((raw, ends))
        if not text or any(raw != f" {text}".encode() for raw, _ in sides):
            sides = [(b"", []), (b"", [])]
        ends = [e for _, e in sides]
        linked = [(x, y) for p, x in ends[0] for q, y in ends[1] if p == q]
        groups, start = [], 0
        for end in sorted({p for p, _ in ends[0]} & {p for p, _ in ends[1]}):
            groups.append("|".join(",".join(str(i) for p, i in e if start < p <= end) for e in ends))
            start = end
        links.update(linked)
        found.append((doc_id, len(ends[0]), len(ends[1]), len(groups), linked, ";".join(groups)))
    most = defaultdict(int)
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    return [(doc_id, na, nb, n, len(linked), sum(links[p] == most[p[1]] for p in linked), sum(links[p] for p in linked),
             hashlib.sha256(text.encode()).hexdigest() if text else "") for doc_id, na, nb, n, linked, text in found]


@pytest.mark.parametrize("chars", [40, 1 << 21])
def test_every_pair_of_ends(spark, monkeypatch, vocabularies, chars):
    monkeypatch.setattr(alignment, "SLICE_CHARS", chars)
    texts = [" ".join(WORDS[(i * k) % len(WORDS)] for k in range(1, 9)) for i in range(25)]
    texts += [None, "", " ", "  two  blanks  ", "\n\ttabs \n", "a▁b", "▁", "a\n  b", "a\r\n\nb", "x\t\n y", "};\r\n\r\n  }", "a\x1c b", "a\u3000\n b\n\n c\n", "x" * 300, "é" * 90, "a\x00b", "the cat", "the cat"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "the cat"), (0, texts[0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_links int").repartition(3)
    found = alignment.align_documents(df, *vocabularies)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows, vocabularies), key=str)


@pytest.mark.parametrize("text", ["the cat ", "cat\n", "a\t ", "x \n", " a "])
def test_white_space_at_the_end(vocabularies, text):
    tokens = alignment.TokenPairs(*vocabularies)
    ids = tokens.encode([text])[0].astype(int)
    assert [i - alignment.SECOND for i in ids.tolist() if i >= alignment.SECOND] == tokens.second.encode(text)


def test_empty_table(spark, vocabularies):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).collect() == []
