"""Tokens of sections, also of texts with very long runs. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

from cartlens.llm import token_counts
from cartlens.llm.jobs import TOKEN_RANKS


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS)


def test_very_long_runs(ranks):
    encoding, lengths = token_counts.load_encoding(ranks)
    for run in (" ", "a", "!", "\n", "7", "é"):
        text = "before" + 2_000_000 * run + "after it"
        ids = token_counts.token_ids(text, encoding)
        assert encoding.decode(ids.tolist()) == text
        assert token_counts.section_tokens(text, [0, 10, 1_000_000], encoding, lengths).sum() == len(ids)


def test_long_texts_encode_as_a_whole(ranks):
    encoding, _ = token_counts.load_encoding(ranks)
    rng = random.Random(1)
    pieces = ["word ", "it's ", "  \n", "12 ", "?! ", "é", "Über ", 300 * " ", 50 * "-", "x" * 40_000, 1000 * " \n"]
    for _ in range(20):
        text = "".join(rng.choices(pieces, [9] * 9 + [1, 1], k=12_000 // rng.randint(1, 9)))
        assert token_counts.token_ids(text, encoding).tolist() == encoding.encode_ordinary(text)


def test_sections_against_single_tokens(spark, ranks):
    rng = random.Random(2)
    encoding, _ = token_counts.load_encoding(ranks)
    texts = ["".join(rng.choices(["one", " two", "\n", "\n\n", " ", "é!", "日本"], k=rng.randrange(40))) for _ in range(60)]
    rows = [*enumerate(texts), (100, None), (101, "")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, section string")
    got = token_counts.count_section_tokens(frame, ranks).collect()
    for doc_id, text in rows:
        text = text or ""
        sections = sorted((r.start, r.length, r.n_tokens) for r in got if r.doc_id == doc_id)
        assert "".join(text[a : a + n] for a, n, _ in sections) == text
        starts, place = [], 0
        for token in encoding.encode_ordinary(text):
            starts.append(place)
            place += len(encoding.decode_single_token_bytes(token))
        for start, length, tokens in sections:
            low, high = len(text[:start].encode()), len(text[: start + length].encode())
            assert tokens == sum(low <= s < high for s in starts)
    assert token_counts.count_section_tokens(frame.limit(0), ranks).count() == 0
