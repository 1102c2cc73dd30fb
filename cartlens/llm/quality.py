"""Quality rules: keep documents that read like trusted text, reject junk.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials
over the buckets, one of trusted documents and one of the whole corpus, give every
bucket a log-likelihood ratio; a document's score is the mean over its n-grams, so
that long and short documents compare. Every document whose score is under one
fixed threshold is rejected, as are those that fail the counting rules.

A few toxic words hardly move the mean of an otherwise ordinary text. So words that
hardly any document holds but those labelled toxic are listed one by one, and a
document with one of them is rejected.

All work is done by Spark's own functions. The bucket weights and the toxic words are
the only data that pass through the driver; their number is limited.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Trusted documents that the target multinomial is fitted on, at most.
TRUSTED_DOCUMENTS = 50_000
#: Corpus n-grams added for each trusted one, so that rare buckets weigh little.
PRIOR_SHARE = 0.4
#: Lowest mean log-likelihood ratio per n-gram of a document that is kept.
LEAST_SCORE = -0.04
LEAST_WORDS = 50
#: Labelled documents of either kind that toxic words are learned from, at most.
TOXIC_LABELS = 50_000
#: Toxic words, at most; with as many labels as above, about half as many are found.
MOST_TOXIC_WORDS = 1_000
#: Share of toxic documents among those with a toxic word, at least.
LEAST_TOXIC_SHARE = 0.9
#: Lowest log-likelihood ratio statistic of a toxic word; chance gives it to one word in a million.
LEAST_EVIDENCE = 24

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas read it per element."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """All words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def hashes_of(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def buckets_of(hashes: Column, buckets: int) -> Column:
    """Bucket of every word and of every pair of neighbours; ``hashes`` must be bound."""
    pairs = F.transform(
        F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
        lambda h, i: F.pmod(F.xxhash64(hashes[i], h), F.lit(buckets)).cast("int"),
    )
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))
    return F.concat(single, pairs)


def repeated_words(hashes: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more.

    Windows are sorted as longs that hold a window's hash above its position, so
    equal ones become neighbours. ``hashes`` must be bound.
    """
    count = F.size(hashes) - 2
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(count, F.lit(0))),
        lambda h, i: F.xxhash64(h, hashes[i + 1], hashes[i + 2]),
    )
    bits = F.length(F.bin(F.greatest(count, F.lit(1)).cast("long")))

    def positions(width: Column) -> Column:
        # Spark shifts by Column only through SQL functions of its own.
        low = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1
        packed = F.transform(
            windows, lambda x, i: F.call_function("shiftleft", x, width).bitwiseOR(i.cast("long"))
        )

        def again(row: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                top = F.call_function("shiftright", x, width)
                before = F.call_function("shiftright", F.get(row, i - 1), width)
                after = F.call_function("shiftright", F.get(row, i + 1), width)
                return F.coalesce(top == before, F.lit(False)) | F.coalesce(top == after, F.lit(False))

            return F.sort_array(F.transform(F.filter(row, same), lambda x: x.bitwiseAND(low)))

        return bind(F.sort_array(packed), again)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return bind(bind(bits, positions), covered)


def duplicate_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(NOT_SPACE))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def trusted_documents(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good and not toxic: all, or a fixed choice of ``most``."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL")
    ids = good.select(F.col("doc_id").cast("long")).distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def bucket_weights(
    documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, prior_share: float = PRIOR_SHARE
) -> np.ndarray:
    """Log-likelihood ratio of trusted text against all text, for each n-gram bucket.

    Counts cover every document. Without trusted documents all weights are zero.
    ``trusted`` must be small enough to broadcast, as :func:`trusted_documents` is.
    """
    marked = documents.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left"
    )
    ngrams = marked.select(
        "good",
        F.explode(
            bind(hashes_of(words_of(F.col("text"))), lambda h: buckets_of(h, buckets))
        ).alias("bucket"),
    )
    counted = ngrams.groupBy("bucket").agg(F.count("*").alias("all"), F.count("good").alias("good"))
    everything, good = np.zeros(buckets), np.zeros(buckets)
    for row in counted.collect():  # one row per bucket
        everything[row["bucket"]], good[row["bucket"]] = row["all"], row["good"]
    share = np.maximum(everything, 1) / max(everything.sum(), 1)
    prior = max(prior_share * good.sum(), 1)
    return np.log((good + prior * share) / ((good.sum() + prior) * share))


def toxic_words(documents: DataFrame, labels: DataFrame, most: int = TOXIC_LABELS) -> list[int]:
    """Hashes of words that nearly only documents labelled toxic hold.

    A toxic word occurs in five or more different toxic texts, and too often there for
    chance. Copies of a text count once, and so do repeats within it. Letter case and edge
    punctuation do not matter.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), (F.col("toxic") != 0).cast("int").alias("bad")
    ).groupBy("doc_id").agg(F.max("bad").alias("bad"))
    kinds = [known.where(F.col("bad") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    chosen = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(F.broadcast(kinds[0].unionByName(kinds[1])), "doc_id")
        .groupBy("text")
        .agg(F.max("bad").alias("bad"))
    )
    bad, everything = F.sum("bad"), F.count("*")
    total = chosen.agg(bad.alias("bad"), everything.alias("all")).first()
    if not total["bad"] or total["bad"] == total["all"]:
        return []
    share = total["bad"] / total["all"]
    words = chosen.select("bad", F.explode(F.array_distinct(plain_hashes(words_of(F.col("text"))))).alias("word"))
    counted = words.groupBy("word").agg(bad.alias("bad"), everything.alias("all")).where("bad >= 5")
    good = F.col("all") - F.col("bad")
    evidence = 2 * (
        F.col("bad") * F.log(F.col("bad") / (F.col("all") * share))
        + F.when(good > 0, good * F.log(good / (F.col("all") * (1 - share)))).otherwise(0.0)
    )
    found = counted.where((F.col("bad") >= LEAST_TOXIC_SHARE * F.col("all")) & (evidence >= LEAST_EVIDENCE))
    return [r["word"] for r in found.orderBy(evidence.desc(), "word").limit(MOST_TOXIC_WORDS).collect()]


def plain_hashes(words: Column) -> Column:
    """Hashes of words in lower case and without punctuation at their edges."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(F.btrim(w, F.lit(".,;:!?\"'()[]*_")))))


def is_toxic(words: Column, toxic: Sequence[int]) -> Column:
    """Whether one of the toxic words is among ``words``."""
    if not toxic:
        return F.lit(False)
    return F.arrays_overlap(plain_hashes(words), F.array(*[F.lit(w) for w in toxic]))


def quality_of(
    text: Column,
    weights: np.ndarray,
    least_score: float = LEAST_SCORE,
    toxic: Sequence[int] = (),
) -> Column:
    """Measures, score and verdict of a text, as one struct."""
    listed = ",".join(f"{w:.5f}" for w in weights)
    # A foldable expression: Spark turns it into one constant array.
    table = F.split(F.lit(listed), ",").cast("array<double>")

    def measured(words: Column) -> Column:
        return bind(
            hashes_of(words),
            lambda h: F.struct(
                F.size(h).cast("long").alias("n"),
                F.length(F.array_join(words, "")).cast("long").alias("chars"),
                repeated_words(h).alias("repeated"),
                F.aggregate(
                    buckets_of(h, len(weights)), F.lit(0.0), lambda total, b: total + F.get(table, b)
                ).alias("total"),
                is_toxic(words, toxic).alias("toxic"),
            ),
        )

    def judged(m: Column) -> Column:
        failed = (m["n"] < LEAST_WORDS) | (100 * m["repeated"] > 50 * m["n"])
        score = m["total"] / F.greatest(2 * m["n"] - 1, F.lit(1))
        return F.struct(
            m["n"].alias("n_words"),
            m["chars"].alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
            duplicate_lines(text).cast("long").alias("n_dup_lines"),
            m["repeated"].alias("n_repeat_words"),
            score.alias("score"),
            failed.alias("base_failed"),
            (~failed & (score >= least_score) & ~m["toxic"]).alias("kept"),
        )

    return bind(bind(words_of(text), measured), judged)


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the bucket weights on ``documents`` and ``labels`` and judge every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    score, base_failed (fewer than 50 words, or over half of them in repeated
    three-word windows) and kept, which toxic documents are not. A missing or empty
    text has no words, scores 0 and fails. Equal rows are judged alike, and copies of
    the whole corpus change no verdict; other columns are ignored.
    """
    weights = bucket_weights(documents, trusted_documents(labels))
    judged = documents.select(
        F.col("doc_id").cast("long"),
        quality_of(F.col("text"), weights, toxic=toxic_words(documents, labels)).alias("quality"),
    )
    return judged.select("doc_id", "quality.*")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with all their columns.

    Missing and empty texts go; repeated rows stay or go together.
    """
    weights = bucket_weights(documents, trusted_documents(labels))
    return documents.where(quality_of(F.col("text"), weights, toxic=toxic_words(documents, labels))["kept"])
