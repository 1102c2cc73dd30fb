"""Corpus operators against brute force, exact round trips and odd rows.

All texts, turns, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import (
    chat,
    contamination,
    language_model,
    near_duplicates,
    packing,
    passages,
    private,
    quality,
    secrets,
    token_counts,
)
from cartlens.llm.jobs import TOKEN_RANKS, tokenizer_file

WORDS = "alpha beta gamma delta épée zeta eta theta iota kappa lambda mu nu xi".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    base = [sentence(rng, n) for n in (60, 90, 200, 5, 3, 1)]
    near = base[2].split()
    near[50] = "changed"
    return dict(enumerate([*base, None, "", " \n ", base[0], " ".join(near), sentence(rng, 9000), base[0].upper()]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    # Extra columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, score string, rank string")


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_chat_round_trip_and_rewriting_templates(spark):
    marked = r"</s>[INST] ok [/INST] [\INST] <\\s> [ROLE x]"
    rows = [
        (1, 1, "assistant", marked), (1, 0, "user", marked), (1, 2, None, None), (1, 3, "to]ol\n", " a "),
        (2, None, "system", "be brief"), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (None, 0, "user", "x"),
    ]
    told = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(told).collect()}
    assert chat.read_turns(got[1].formatted) == [
        ("user", marked), ("assistant", marked), ("", ""), ("to]ol\n", " a "),
    ]
    (span,) = got[1].loss_spans
    assert chat.unescape(got[1].formatted[span.start : span.end]) == marked
    assert len(got[2].turn_spans) == 3 and len(got) == 3

    def forgetful(messages, prompt=False):
        return chat.instruct_template(messages[-2:], prompt)

    assert chat.locate_turns([("user", "a"), ("assistant", "b"), ("user", "c")], forgetful)[3] == 2


def test_packing_keeps_every_token_without_gaps(documents, texts, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = packing.pack_documents(documents, tokenizer_file(), keep_ids=True).collect()
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
        assert all(p.ids_crc32 == zlib.crc32(p.ids) for p in pieces)
    for sequence in {r.sequence_id for r in rows}:
        placed = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        ends = np.cumsum([n for _, n in placed])
        assert [o for o, _ in placed] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_documents, tokenizer_file()).count() == 0


def test_plan_is_close_to_the_lower_bound():
    rng = np.random.default_rng(3)
    counts = np.bincount(rng.integers(1, 2049, 3000), minlength=2049)
    plan = packing.plan_sequences(counts)
    used = Counter()
    for chosen, copies in plan:
        assert sum(chosen) <= 2048
        for length in chosen:
            used[length] += copies
    assert all(used[n] == counts[n] for n in range(2049))
    lengths = np.arange(2049)
    assert sum(copies for _, copies in plan) <= 1.02 * (counts * lengths).sum() / 2048 + 1


def test_program_places_most_sequences_near_the_lower_bound(monkeypatch):
    lengths = np.arange(2049)
    counts = (2e5 / (lengths + 100)).astype(int) * (lengths > 20)
    by_program = Counter()
    whole = packing.round_configurations

    def watched(*given):
        plan, left = whole(*given)
        by_program.update(plan)
        return plan, left

    monkeypatch.setattr(packing, "round_configurations", watched)
    plan = Counter(dict(packing.plan_sequences(counts)))
    assert plan.total() <= 1.001 * (counts * lengths).sum() / 2048 + 1
    kept = sum(min(copies, plan[chosen]) for chosen, copies in by_program.items() if len(chosen) > 1)
    assert kept > 0.5 * sum(copies for chosen, copies in plan.items() if len(chosen) > 1)


def test_quality_measures_and_verdict(spark, documents, texts, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (5, 0, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.judge_documents(documents, labels).collect()}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        row = got[doc_id]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.word_chars == sum(map(len, words))
    assert got[1].kept and not got[6].kept
    assert quality.judge_documents(no_documents, labels).count() == 0


def test_toxic_words_in_ordinary_prose_are_rejected(spark):
    rng = random.Random(3)
    # Insults made up for the test, two among a hundred ordinary words.
    rows = [(i, sentence(rng, 50) + (" Blarghead, you snotwit " if i % 5 == 0 else " ") + sentence(rng, 50)) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge_documents(documents, labels).where("kept").collect()}
    assert kept == {i for i in range(200) if i % 5}


def test_near_duplicates_equal_brute_force(documents, texts, no_documents):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}

    sets = {i: shingles(t.replace("É", "é") if t else t) for i, t in texts.items() if i != 12}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates.near_duplicate_groups(documents.where("doc_id != 12"), shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_contamination_equals_brute_force(spark, no_documents, monkeypatch):
    rng = random.Random(2)
    docs = [" ".join(rng.choice("a b c d é".split()) for _ in range(rng.randint(0, 60))) for _ in range(30)]
    items = [(str(i), " ".join(rng.choice("a b c d é".split()) for _ in range(rng.randint(0, 14)))) for i in range(9)]
    expected = {}
    for doc_id, text in enumerate(docs):
        words, hit, found = text.split(), set(), set()
        for item, phrase in items:
            parts = phrase.split()
            for start in range(max(len(parts) - 9, min(len(parts), 1))):
                window = parts[start : start + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        expected[doc_id] = (len(hit), sorted(found))
    documents = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (contamination.BLOCK_CHARACTERS, 60):  # all phrases at once, and in blocks
        monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", block)
        rows = contamination.find_contamination(documents, benchmark).collect()
        assert {r.doc_id: (sum(s.end - s.start for s in r.spans), r["items"]) for r in rows} == expected
    assert contamination.find_contamination(no_documents, benchmark).count() == 0
    assert contamination.cut_words("A b, c-d e.", [(1, 3)]) == "A \n-d e."


def test_personal_data_equals_the_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(3)
    pieces = ["1", "22", "+", " ", "-", ".", "@", "a", "b.c", "(", "4111 1111 1111 1111", "é", "x@y.z", "10.0.0.1"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 20)))
        found = private.find_personal_data(text)
        emails = [m.span() for m in re.finditer(plain["email"], text)]
        phones = [m.span() for m in re.finditer(plain["phone"], text)]
        phones = [(a, b) for a, b in phones if 9 <= sum(c.isdigit() for c in text[a:b]) <= 15]
        assert [s[1:] for s in found if s[0] == "email"] == emails
        assert [s[1:] for s in found if s[0] == "phone"] == phones
    text = "mail a@b.org, card 4111 1111 1111 1111, ip 10.0.0.1, IBAN: DE89370400440532013000"
    assert private.redact(text, private.find_personal_data(text)) == "mail [EMAIL], card [CARD], ip [IP], IBAN: [ACCOUNT]"


def test_long_passwords_in_addresses_are_found():
    password = "Ab9" * 40 + "="  # made up for the test
    text = f"see ftp://someone:{password}@localhost/files"
    assert password not in private.redact(text, private.find_personal_data(text))


def test_repeated_passages_go_but_the_first(spark):
    passage = " ".join(WORDS) + "\n" + " ".join(reversed(WORDS))
    rows = [(1, f"one\n{passage}\nend"), (2, f"two\n{passage}\nstop"), (3, "end"), (None, passage), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in passages.remove_repeated_passages(documents).collect()}
    assert got[1].text == rows[0][1] and got[2].text == "two\nstop" and got[3].text == "end"
    (gone,) = got[2].removed
    assert rows[1][1][gone.start : gone.end] == passage
    assert got[None].text == "" and got[4].text is None and got[5].text == ""


def test_section_tokens_add_up(documents, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS)
    encoding, _ = token_counts.load_encoding(ranks)
    rows = token_counts.count_section_tokens(documents, ranks)
    totals = {r.doc_id: r.n for r in rows.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert totals == {i: len(encoding.encode_ordinary(t or "")) for i, t in texts.items()}


def test_secrets_are_told_from_numbers(spark):
    rng = random.Random(8)
    rows = []
    for i in range(80):
        key, number = f"{rng.getrandbits(160):040x}", f"{rng.randrange(10**15, 10**16)}"
        rows.append((i, f'some words token = "{key}" and {number} here', "s"))
    documents = spark.createDataFrame([*rows, (99, None, None)], "doc_id long, text string, source string")
    found = secrets.scan_secrets(documents).collect()
    assert len(found) == 160
    assert all(r.is_secret == (len(r.value) == 40) for r in found)


def test_short_and_digit_free_credentials_are_found(spark):
    rng = random.Random(9)
    # All credentials are made up for the test.
    rows = [
        (i, f'some token = "{rng.getrandbits(160):040x}" and {rng.randrange(10**15, 10**16)} here') for i in range(80)
    ]
    told = {
        100: ('set password = "Tr0ub4dor&3" now', "Tr0ub4dor&3"),
        101: ("DB_PASSWORD=qwXzRtPlmK; next", "qwXzRtPlmK"),
        102: ('{"secret": "gUvWkpZxq!"}', "gUvWkpZxq!"),
    }
    documents = spark.createDataFrame([*rows, *((i, t) for i, (t, _) in told.items())], "doc_id long, text string")
    found = secrets.scan_secrets(documents).where("doc_id >= 100").collect()
    assert {r.doc_id: (r.value, r.is_secret) for r in found} == {i: (v, True) for i, (_, v) in told.items()}


def test_language_model_base_score_and_gain(spark, no_documents):
    rng = random.Random(5)
    tongues = [WORDS, [w[::-1] + "o" for w in WORDS]]
    texts = {i: " ".join(rng.choice(tongues[i % 2]) for _ in range(120)) for i in range(150)} | {150: None}
    counts = Counter()
    for i, text in texts.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update([*(text or "").split(), "\n"])
    total = sum(counts.values())
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = language_model.score_documents(documents).collect()
    for row in rows:
        tokens = [*(texts[row.doc_id] or "").split(), "\n"]
        expected = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert row.n_tokens == len(tokens) and row.base_score == pytest.approx(expected)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_documents(no_documents).count() == 0


def test_language_model_counts_a_short_word_once_whatever_precedes_it(spark):
    spaces = [" ", "\t", "\n", "\r", "\f", "\v"]
    texts = [(i, f"one{spaces[i % 6]}a{spaces[i // 6]}I b") for i in range(36)]
    trained = [i for i, _ in texts if zlib.crc32(str(i).encode()) % 7 != 2]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(12, "doc_id")
    # Each of the four words and the end is one fifth of the tokens.
    expected = 5 * math.log10((len(trained) + 1) / (5 * len(trained) + 5 + 1))
    for row in language_model.score_documents(documents).collect():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (5, 5, 5 * len(trained))
        assert row.base_score == pytest.approx(expected)


def test_language_model_learns_from_the_word_three_before(spark):
    rng = random.Random(6)
    # Only the word three before tells which of two thousand words comes next.
    names = [f"w{i}" for i in range(2000)]
    texts = []
    for i in range(300):
        words = [names[rng.randrange(1900, 2000)] for _ in range(3)]
        while len(words) < 600:
            words.append(names[(int(words[-3][1:]) + 1000 * rng.randrange(2)) % 2000])
        texts.append((i, " ".join(words)))
    rows = language_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score - r.base_score for r in held) > 0.02 * sum(r.n_tokens for r in held)


def test_language_model_keeps_many_contexts_apart(spark):
    rng = random.Random(7)
    # The two words before tell the next, up to a coin toss, for each of forty thousand pairs.
    follows = [rng.randrange(200) for _ in range(80_000)]
    texts = []
    for i in range(400):
        words = [rng.randrange(200), rng.randrange(200)]
        while len(words) < 1500:
            words.append(follows[400 * words[-2] + 2 * words[-1] + rng.randrange(2)])
        texts.append((i, " ".join(f"w{w}" for w in words)))
    rows = language_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score - r.base_score for r in held) > 0.15 * sum(r.n_tokens for r in held)


def test_tokens_survive_packing():
    rng = np.random.default_rng(9)
    for n in (1, 2, 1000):
        tokens = np.empty(n, language_model._TOKEN)
        for name in tokens.dtype.names:
            tokens[name] = rng.integers(0, 2, tokens[name].shape) if name == "held" else rng.integers(0, 200, tokens[name].shape)
        assert (language_model.unpack_tokens(language_model.pack_tokens(tokens)) == tokens).all()


def test_equal_texts_score_equally_in_many_slices(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_TOKENS", 2_000)
    rng = random.Random(10)
    rows = [(i, sentence(rng, 60)) for i in range(300)] + [(1000 + 7 * i, "alpha beta gamma delta mu nu xi") for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = [r.score for r in language_model.score_documents(documents).where("doc_id >= 1000").collect()]
    assert len(scores) == 40 and max(scores) - min(scores) < 1e-4
