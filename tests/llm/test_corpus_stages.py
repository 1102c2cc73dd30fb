"""What the filtering stages keep, cut and replace. Made-up texts and personal data unless read from tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlens.llm import contamination, near_duplicates, private, quality

COLUMNS = "doc_id long, text string, row string, text_key string, document string, spans string"


def frame_of(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], COLUMNS)


def kept(documents) -> Counter:
    assert documents.columns == ["doc_id", "text", "row", "text_key", "document", "spans"]
    return Counter((r.doc_id, r.text) for r in documents.collect())


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_one_row_of_each_group_stays(spark):
    near = prose(1).replace(" ", "  ", 3) + " more"
    rows = [(1, prose(1)), (1, prose(1)), (2, near), (None, prose(1).upper()), (None, prose(2)), (3, prose(3)), (3, prose(4)),
            (5, None), (5, None), (6, ""), (7, " \n")]
    got = kept(near_duplicates.distinct_documents(frame_of(spark, rows)))
    assert sum(n for (_, text), n in got.items() if text and text.lower().startswith(prose(1)[:20])) == 1
    others = [(None, prose(2)), (3, prose(3)), (3, prose(4)), (5, None), (5, None), (6, ""), (7, " \n")]
    assert Counter(others) <= got and sum(got.values()) == 8
    assert kept(near_duplicates.distinct_documents(frame_of(spark, rows).limit(0))) == {}


@pytest.mark.parametrize("characters", [contamination.BLOCK_CHARACTERS, 60])
def test_benchmark_phrases_are_cut_once(spark, monkeypatch, characters):
    monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", characters)
    words = prose(8, 40).split()
    # Overlapping items, which fall into different blocks if blocks are small.
    items = [(str(i), " ".join(words[i : i + 15])) for i in range(0, 25, 5)]
    benchmark = spark.createDataFrame([*items, (None, None)], "item_id string, text string")
    rows = [(1, f"before {' '.join(words)} after"), (1, f"before {' '.join(words)} after"), (2, prose(9)), (3, None), (4, "")]
    got = kept(contamination.decontaminated_documents(frame_of(spark, rows), benchmark))
    left = " ".join(words[35:])
    assert Counter((i, None if t is None else " ".join(t.split())) for i, t in got.elements()) == Counter(
        [(1, f"before {left} after")] * 2 + rows[2:]
    )
    assert kept(contamination.decontaminated_documents(frame_of(spark, rows), benchmark.limit(0))) == Counter(rows)


def test_personal_data_is_replaced(spark):
    rows = [(1, "write to jo@example.com or +49 30 1234567 now"), (2, "nothing here"), (2, "nothing here"), (3, None), (4, "")]
    got = kept(private.redacted_documents(frame_of(spark, rows)))
    (changed,) = [text for i, text in got if i == 1]
    assert re.fullmatch(r"write to \S+ or \S+ now", changed) and "example" not in changed and "1234" not in changed
    assert got - Counter([(1, changed)]) == Counter(rows[1:])
    assert kept(private.redacted_documents(frame_of(spark, rows).limit(0))) == {}


def test_good_documents_are_kept_and_copies_change_nothing(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    once = quality.judge_documents(documents, labels.where(learned)).join(labels.where(~learned), "doc_id")
    shares = {
        (r.quality, r.toxic): r.share
        for r in once.where("NOT base_failed").groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    }
    assert shares[1, 0] >= 0.95 and shares[1, 1] <= 0.15 and shares[0, 0] <= 0.05

    part = documents.where("doc_id < 1500")
    copied = part.select(F.explode(F.sequence(F.lit(0), F.lit(4))).alias("copy"), "*")
    shift = F.col("doc_id") + F.col("copy") * 1_000_000
    more = labels.select(F.explode(F.sequence(F.lit(0), F.lit(4))).alias("copy"), "*").withColumn("doc_id", shift)
    single = quality.judge_documents(part, labels).select("doc_id", "kept")
    fivefold = quality.judge_documents(copied.withColumn("doc_id", shift), more).select("doc_id", "kept")
    verdicts = fivefold.groupBy((F.col("doc_id") % 1_000_000).alias("doc_id"), "kept").count()
    assert verdicts.where("count != 5").isEmpty()
    assert verdicts.select("doc_id", "kept").exceptAll(single).isEmpty()
