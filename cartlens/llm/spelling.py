"""Spelling variants: words one edit away from a far more frequent word.

A word's letters, their order ignored, are a set with repeats, or a binary vector with one
place for each letter and repetition. One edit changes at most two places. The letters are
dealt into four parts; two words one edit apart then agree in at least two of them, and in
three if a letter was only added. So every word is filed under each choice of parts that
may agree, equal entries meet in a join, and the pairs are verified.

One edit also leaves the first or the second half of a word as it is. Entries hold that half
too, because words of the same letters in any order would otherwise all meet.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.sources.storage import new_output_folder, write_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters of a word: A to Z and the accented Latin ones, with the two signs among them.
LETTERS = CAPITALS + CAPITALS.lower() + "".join(map(chr, range(0xC0, 0x100)))
LEAST_CHARS = 6
LEAST_COUNT = 5
#: How many times as frequent as a variant the word must be that it is a variant of.
TIMES_AS_FREQUENT = 5
PARTS = 4


def count_words(texts: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of letters in ``text``, A to Z in lower case, that are long and frequent enough."""
    lower = F.translate("text", CAPITALS, CAPITALS.lower())
    runs = texts.select(F.explode(F.regexp_extract_all(lower, F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    counts = runs.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _entries(word: Column) -> Column:
    """What a word is filed under: structs of length, edit kind, unchanged half, kept parts, letters.

    ``length`` is that of the shorter word of a pair. Words of equal length may differ in two
    places of their vectors; of two words of different length, the longer has one place more.
    """
    chars = F.char_length(word)
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    entries = []
    for changed, length in ((2, chars), (1, chars), (1, chars - 1)):
        longer = length is not chars
        half = F.floor(length / 2).cast("int")
        first = F.substring(word, F.lit(1), half)
        second = F.substring(word, chars - (length - half) + 1, length - half)
        for dropped in combinations(range(PARTS), changed):
            kept = F.translate(letters, "".join(c for c in LETTERS if ord(c) % PARTS in dropped), "")
            for name, same in (("first", first), ("second", second)):
                key = F.concat_ws(" ", length, F.lit(f"{name}{dropped}"), same, kept)
                entries.append(F.struct(F.xxhash64(key).alias("key"), F.lit(changed == 1).alias("added"), F.lit(longer).alias("longer")))
    return F.array(*entries)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all ordered pairs of ``words`` (word, n) exactly one edit apart."""
    filed = words.select("word", "n", F.explode(_entries(F.col("word"))).alias("e")).select("word", "n", "e.*")
    others = filed.select("key", "added", "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Of equally long words, the smaller one comes first; else the shorter one. Every word has
    # many entries, which its stored size doesn't tell, so entries must not be broadcast.
    pairs = filed.where("NOT longer").join(others.where("longer OR NOT added").hint("merge"), ["key", "added"])
    pairs = pairs.where("added OR word < near").where(F.levenshtein("word", "near", 1) == 1)
    once = pairs.select("word", "n", "near", "near_n").distinct()
    return once.select(
        F.explode(
            F.array(
                F.struct("word", "n", "near", "near_n"),
                F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
            )
        ).alias("pair")
    ).select("pair.*")


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms ends. Every round doubles the steps taken."""
    spark = forms.sparkSession
    steps = write_table(forms.select("word", F.col("form").alias("root")), new_output_folder(spark, "forms"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = steps.join(onward, "root", "left")
        if joined.where("further IS NOT NULL").isEmpty():
            return steps
        steps = write_table(
            joined.select("word", F.coalesce("further", "root").alias("root")), new_output_folder(spark, "forms")
        )


def group_spellings(
    texts: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT
) -> DataFrame:
    """Every frequent word of ``texts`` (text) with the word that it is a variant of.

    Returns word, form, root, n, n_near and form_n. ``form`` is the most frequent word one edit
    away (ties: the first in code-point order), if it is at least ``times`` as frequent; else it
    and ``form_n`` are NULL. ``root`` is the end of the chain of forms, the word itself without
    one. ``n_near`` counts all frequent words one edit away. Missing and empty texts hold no
    words; other columns are ignored; no words give an empty result.
    """
    spark = texts.sparkSession
    words = write_table(count_words(texts, least_chars, least_count), new_output_folder(spark, "words"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"), F.col("near_n"))).alias("best"), F.first("n").alias("n")
    )
    is_form = F.col("best.near_n") >= times * F.col("n")
    near = write_table(
        best.select(
            "word", "n_near",
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, F.col("best.near_n")).alias("form_n"),
        ),
        new_output_folder(spark, "near-words"),
    )
    roots = _follow(near.where("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )
