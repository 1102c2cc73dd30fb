"""Removal of repeated passages against a search for equal word runs. All texts are made up."""

from __future__ import annotations

import random

from cartlens.llm.passages import remove_repeated_passages


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def broken(rng: random.Random, text: list[str]) -> str:
    return "".join(w + rng.choice(["  ", "\n", *" " * 12]) for w in text)


def test_passages_inside_lines(spark):
    rng = random.Random(3)
    passages = [words(rng, 50) for _ in range(40)]
    rows, repeats = [], {}
    for i in range(400):
        own = words(rng, 120)
        at = rng.randrange(120)
        if i % 2:
            k = rng.randrange(40)
            repeats[i] = k if k in repeats.values() else None
            text = broken(rng, own[:at]) + broken(rng, passages[k]).upper() + broken(rng, own[at:])
            if repeats[i] is None:
                repeats[i] = k
                rows.append((i, text, "first"))
                continue
            rows.append((i, text, "again"))
        else:
            rows.append((i, broken(rng, own), "unique"))
    got = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string, digest string")).collect()}
    for i, text, kind in rows:
        if kind != "again":
            assert got[i].removed == [] and got[i].text == text
            continue
        (gone,) = got[i].removed
        cut = text[gone.start : gone.end].lower().split()
        assert len(cut) >= 25 and " ".join(cut) in " ".join(passages[repeats[i]])
        assert len(got[i].text.split()) == 170 - len(cut)


def test_rows_that_occur_twice(spark):
    lines = "\n".join(" ".join(words(random.Random(i), 10)) for i in range(5))
    rows = [(1, lines), (2, f"new\n{lines}\nend"), (2, f"new\n{lines}\nend"), (3, None), (3, None), (4, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in remove_repeated_passages(frame.where("doc_id < 3")).collect())
    assert got == [(1, lines), (2, "new\nend"), (2, "new\nend")]
    assert {(r.doc_id, r.text) for r in remove_repeated_passages(frame.where("doc_id > 2")).collect()} == {(3, None), (4, "")}
    assert remove_repeated_passages(frame.limit(0)).count() == 0


def test_a_very_long_text(spark):
    text = " ".join(words(random.Random(1), 300_000))
    first, second = remove_repeated_passages(
        spark.createDataFrame([(1, text), (2, "x " + text)], "doc_id long, text string")
    ).orderBy("doc_id").collect()
    assert first.text == text and len(second.text.split()) < 50
