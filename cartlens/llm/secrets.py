"""Secret scans: find credential-like words and tell secrets from look-alikes.

Candidates are long words with digits, and whatever is assigned to a name that announces
a credential, however short. A random forest judges each by its length,
its character transitions, how much of it common words cover, the path or source
it comes from and the words around it. All work uses Spark's own functions and its
machine-learning library.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.quality import bind, words_of
from cartlens.sources.storage import new_output_folder, write_table

SHORTEST = 16
#: Labelled findings that the forest is trained on, at most.
TRAINING_FINDINGS = 50_000
DICTIONARY_WORDS = 300
SOURCE_BUCKETS = 32

_EDGES = r"^[^A-Za-z0-9]+|[^A-Za-z0-9]+$"
_CUE = r"(?i)(token|key|secret|passw|auth|credential)"
_ASSIGNED = r"[=:]$"
#: A credential's name and the sign that assigns to it, at the end of the words before or at a word's start.
_NAME = r"[\w.-]*(?:token|key|secret|passw|auth|credential)[\w.-]*[\"'`\]]*"
_NAMED_BEFORE = rf"(?i){_NAME} ?:?[=:]$"
_NAMED_WITHIN = rf"(?i)^[^\w=:]*{_NAME}:?[=:]"
#: What encloses or follows an assigned value without being part of it.
_QUOTES = r"^[\"'`(\[{<]+|[\"'`)\]}>,;.]+$"
FEATURES = [
    "length", "digit_share", "upper_share", "class_changes", "distinct_share",
    "covered", "source_bucket", "has_path", "cue_near", "assigned", "quoted",
]


def common_words(documents: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent plain words of four to eight letters in all texts."""
    words = documents.select(F.explode(words_of(F.col("text"))).alias("word"))
    plain = words.where(F.length("word").between(4, 8)).where(F.col("word").rlike("^[a-z]+$"))
    ranked = plain.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return [row.word for row in ranked.collect()]


def find_candidates(documents: DataFrame, dictionary: list[str]) -> DataFrame:
    """One row per candidate of every document (doc_id, text and, if there, source).

    Gives doc_id, word_index (its place among the words of the text), value and the
    forest's features. A missing text has none; repeated candidates all count.
    """
    source = F.col("source") if "source" in documents.columns else F.lit("")
    found = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(source.cast("string"), F.lit("")).alias("source"),
        F.explode(
            bind(
                words_of(F.col("text")),
                lambda words: F.filter(
                    F.transform(
                        words,
                        lambda w, i: F.when(
                            ((F.length(w) >= SHORTEST) & w.rlike("[0-9]"))
                            | (w.rlike("[=:]") & w.rlike(_NAMED_WITHIN))
                            | (
                                F.coalesce(F.get(words, i - 1), F.lit("")).rlike(_ASSIGNED)
                                & F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)).rlike(_NAMED_BEFORE)
                            ),
                            F.struct(
                                i.alias("word_index"),
                                w.alias("word"),
                                F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)).alias("before"),
                            ),
                        ),
                    ),
                    lambda x: x.isNotNull(),
                ),
            )
        ).alias("c"),
    ).select("doc_id", "source", "c.*")
    # The value may be written as name=value in one word.
    long = F.regexp_replace(F.regexp_replace("word", r"^[A-Za-z_.-]+[=:]", ""), _EDGES, "")
    named = F.col("before").rlike(_NAMED_BEFORE) | F.col("word").rlike(_NAMED_WITHIN)
    short = F.regexp_replace(F.regexp_replace("word", _NAMED_WITHIN, ""), _QUOTES, "")
    is_long = (F.length(long) >= SHORTEST) & F.col("word").rlike("[0-9]")
    value = F.when(is_long, long).when(named & short.rlike("[A-Za-z0-9]"), short)
    found = found.withColumn("value", value).where("value IS NOT NULL")
    length = F.length("value")
    lower = F.lower("value")
    listed = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"

    def share(pattern: str):
        return F.regexp_count("value", F.lit(pattern)) / length

    return found.select(
        "doc_id",
        "word_index",
        "value",
        length.cast("double").alias("length"),
        share("[0-9]").alias("digit_share"),
        share("[A-Z]").alias("upper_share"),
        share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])").alias("class_changes"),
        (F.size(F.array_distinct(F.split(lower, ""))) / length).alias("distinct_share"),
        (1 - F.length(F.regexp_replace(lower, listed, "")) / length).alias("covered"),
        F.pmod(F.xxhash64("source"), F.lit(SOURCE_BUCKETS)).cast("double").alias("source_bucket"),
        F.col("word").rlike(r"[/\\].*[/\\]").cast("double").alias("has_path"),
        F.concat_ws(" ", "before", "word").rlike(_CUE).cast("double").alias("cue_near"),
        (F.col("before").rlike(_ASSIGNED) | F.col("word").rlike("^[A-Za-z_.-]+[=:]") | F.col("word").rlike(_NAMED_WITHIN))
        .cast("double")
        .alias("assigned"),
        F.col("word").rlike("[\"'`]").cast("double").alias("quoted"),
    )


def label_findings(candidates: DataFrame) -> DataFrame:
    """Findings whose nature their form settles, with ``label`` 1 for secrets and 0 for others.

    A mixed value assigned to a name that announces a credential is a secret. Plain
    numbers, addresses, dates and values made of words are not. All others stay out.
    """
    value = F.col("value")
    secret = (F.col("cue_near") + F.col("assigned") == 2) & (F.col("class_changes") > 0.1)
    other = value.rlike(r"^[0-9 ().+-]+$") | value.contains("@") | (F.col("covered") > 0.5)
    return candidates.withColumn("label", F.when(other, 0.0).when(secret, 1.0)).where("label IS NOT NULL")


def train_forest(findings: DataFrame, most: int = TRAINING_FINDINGS) -> RandomForestClassificationModel | None:
    """A forest fitted on labelled findings, or None where they lack one of the two labels.

    Of more than ``most`` findings it takes a fixed choice by hash.
    """
    chosen = findings.orderBy(F.xxhash64("doc_id", "word_index", "value")).limit(most)
    if len(chosen.select("label").distinct().take(2)) < 2:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen)
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, featureSubsetStrategy="sqrt")
    return forest.fit(rows.select("features", "label"))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Every candidate of every document with the forest's verdict.

    Returns doc_id, word_index, value, probability and is_secret. Without labelled
    findings of both kinds there is nothing to learn from: the settled labels
    decide, and other candidates count as secrets.
    """
    spark = documents.sparkSession
    candidates = write_table(
        find_candidates(documents, common_words(documents)), new_output_folder(spark, "candidates")
    )
    labelled = label_findings(candidates)
    forest = train_forest(labelled)
    if forest is None:
        judged = candidates.join(
            labelled.select("doc_id", "word_index", "value", "label").distinct(),
            ["doc_id", "word_index", "value"],
            "left",
        ).withColumn("probability", F.coalesce("label", F.lit(1.0)))
    else:
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates)
        judged = forest.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return judged.select(
        "doc_id", "word_index", "value", "probability", (F.col("probability") >= 0.5).alias("is_secret")
    )
