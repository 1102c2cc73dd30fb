"""Spelling variants against a comparison of all pairs. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from cartlens.llm.spelling import group_spellings, near_words


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_of(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(12)
    made = {"".join(rng.choice("abé") for _ in range(rng.choice([6, 7, 8]))): rng.choice([5, 6, 30, 200]) for _ in range(250)}
    # A chain in which every word is five times as frequent as the one before; and the ends of a word.
    made |= {"chainaaa": 5, "chainaab": 25, "chainabb": 125, "chainbbb": 625, "xchainbbb": 5, "chainbbbx": 5, "hainbbb": 4}
    made |= {"aaaaaaaaaaaa": 5, "aaaaaaaaaaaaa": 25, "short": 90}
    texts = [(" ".join([word] * n), "x") for word, n in made.items()]
    got = group_spellings(spark.createDataFrame(texts, "text string, word string")).collect()
    counts = {w: n for w, n in made.items() if len(w) >= 6 and n >= 5}
    assert len(got) == len(counts) and set(map(tuple, got)) == variants_of(counts)


def test_what_counts_as_a_word(spark):
    texts = ["CHEESE cheese,cheese\ncheese7cheese", "ÉCLAIR éclair " * 5, None, "", "日本語日本語 " * 9, "crème_brûlée " * 5]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r.n for r in group_spellings(frame).collect()}
    expected = Counter({"cheese": 5, "Éclair": 5, "éclair": 5, "brûlée": 5})
    assert got == expected
    assert group_spellings(frame.limit(0)).count() == 0


def test_a_very_long_text(spark):
    frame = spark.createDataFrame([("basket baskets " * 200_000 + "baskt " + "b" * 100_000,)], "text string")
    got = {r.word: (r.n, r.n_near) for r in group_spellings(frame).collect()}
    assert got == {"basket": (200_000, 1), "baskets": (200_000, 1)}


def test_entries_of_words_are_not_broadcast(spark, capsys):
    near_words(spark.createDataFrame([("basket", 9), ("baskets", 7)], "word string, n long").coalesce(1).checkpoint()).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
