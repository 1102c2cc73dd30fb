"""The trie of conversation beginnings: what conversations share, and what sharing saves.

Every distinct beginning of a conversation is a node. The trie is built by cutting at half
depth, again and again: each path falls into an upper part and the rest, which hangs from
the beginning that the upper part ends in. Equal parts are kept once, so beginnings that
many conversations share are cut once. All parts of a level are worked on together, so
there are as many levels as the logarithm of the longest conversation.

Totals then go the other way. When two levels are joined, the totals of the lower forests
are grafted on the cut they hang from and on every node above it in the upper part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.sources.storage import new_output_folder, write_table

#: Consecutive ids that are joined to one text before hashing: 2 to this power.
ID_BLOCK_BITS = 12


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path): every conversation's beginnings, shortest first.

    A beginning holds its name and the code points of its last text and of all its texts.
    """
    said = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = said.select(
        "conv_id",
        F.row_number().over(order).alias("depth"),
        F.char_length("text").cast("long").alias("chars"),
        "turn", "role", "text",
    )
    # Digests of numbered turns are combined by exclusive or, so that a running
    # aggregate names every beginning.
    named = numbered.select(
        "conv_id",
        F.struct(
            "depth",
            F.struct(
                F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("a"),
                F.bit_xor(F.xxhash64("text", "role", "depth")).over(so_far).alias("b"),
            ).alias("name"),
            "chars",
            F.sum("chars").over(so_far).alias("chars_so_far"),
        ).alias("beginning"),
    )
    whole = named.groupBy("conv_id").agg(F.sort_array(F.collect_list("beginning")).alias("path"))
    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
    return ids.join(whole, "conv_id", "left").withColumn("path", F.coalesce("path", F.array().cast(whole.schema["path"].dataType)))


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _distinct_parts(parts: DataFrame) -> DataFrame:
    """One of each set of equal parts; parts are equal if they start and end in equal beginnings."""
    ends = F.element_at("path", -1)["name"]
    return (
        parts.groupBy("root", ends.alias("end"))
        .agg(F.first("path").alias("path"))
        .select("root", "path")
    )


def _cut(parts: DataFrame, height: int) -> DataFrame:
    """Cut all parts after ``height`` beginnings: the upper part, and what hangs from its end."""
    upper = F.struct("root", F.slice("path", 1, height).alias("path"))
    lower = F.struct(
        F.get("path", F.lit(height - 1))["name"].alias("root"),
        F.slice("path", height + 1, 2**31 - 1).alias("path"),
    )
    both = parts.select(F.explode(F.array(upper, lower)).alias("part")).select("part.*")
    return _distinct_parts(both.where(F.size("path") > 0))


def _graft(totals: DataFrame, parts: DataFrame, height: int) -> DataFrame:
    """Add the totals of the forests below each cut to the nodes above it, up to ``height`` of them.

    ``n_convs`` conversations from below pass through every node from the cut upwards, so
    each of these nodes saves its text that many times more.
    """
    hanging = (
        totals.where(F.pmod(F.col("depth") - 1, F.lit(2 * height)) == height)
        .groupBy(F.col("parent").alias("cut"))
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")])
    )
    upper = (
        parts.where(F.size("path") > height)
        .select("root", F.slice("path", 1, height).alias("path"))
        .transform(_distinct_parts)
        .select(F.element_at("path", -1).alias("last"), F.explode("path").alias("node"))
    )
    grafts = upper.join(hanging, F.col("last.name") == F.col("cut")).select(
        F.col("node.name").alias("name"),
        "conv_id",
        "n_convs",
        "n_leaves",
        (
            F.col("saved_tokens")
            + F.col("n_convs") * (F.col("last.chars_so_far") - F.col("node.chars_so_far") + F.col("node.chars"))
        ).alias("saved_tokens"),
    )
    return (
        totals.unionByName(grafts, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            *[F.max(c).alias(c) for c in ("parent", "depth", "n_children", "ends_sha256")],
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")],
        )
    )


def _hash_lists(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256): digest of the ascending, comma-joined ids that end in each node.

    Ids are joined in blocks first; a task then reads the blocks one after the other,
    so a node that very many conversations end in needs no more memory than others.
    """
    blocks = (
        ends.groupBy("name", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .select("name.a", "name.b", "block", "ids")
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "block")
    )

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            done = []
            for a, b, ids in zip(frame.a, frame.b, frame.ids):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    hashed = blocks.mapInPandas(digest, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("name"), "ends_sha256")


def build_prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id), whose turns are ``turns``.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by turn number, a missing one first, then by role and text. A missing role or
    text counts as empty. Rows without a conv_id are left out. A conversation without turns
    ends in the root, the beginning of no turns; turns of conversations that aren't listed
    are ignored. Without conversations the result is empty.

    Returns conv_id (smallest conversation with this beginning), depth (its turns),
    parent_conv_id (conv_id of the beginning one turn shorter), n_convs, n_children,
    n_leaves (childless nodes below, or itself), saved_tokens (code points that conversations
    below needn't repeat) and ends_sha256 (digest of the conversations that end here).
    A conversation's turns meet in one row, at about 40 bytes each.
    """
    spark = turns.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        return write_table(table, new_output_folder(spark, name))

    paths = written(_paths(turns, conversations), "beginnings")
    longest = paths.agg(F.max(F.size("path"))).first()[0] or 0
    parts = _distinct_parts(paths.where(F.size("path") > 0).select(_root().alias("root"), "path"))
    levels: list[tuple[int, DataFrame]] = []
    height = 1 << max(longest - 1, 0).bit_length()
    while height > 1:
        height //= 2
        parts = written(parts, "trie-parts")
        levels.append((height, parts))
        parts = _cut(parts, height)

    edges = written(
        parts.select(F.col("path")[0]["name"].alias("name"), F.col("root").alias("parent"),
                     F.col("path")[0]["depth"].alias("depth"), F.col("path")[0]["chars"].alias("chars")),
        "trie-nodes",
    )
    ends = paths.select(
        F.when(F.size("path") == 0, _root()).otherwise(F.try_element_at("path", F.lit(-1))["name"]).alias("name"),
        "conv_id",
    )
    root = ends.limit(1).select(
        _root().alias("name"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("chars")
    )
    known = [
        edges,
        root,
        ends.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_ends")),
        edges.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children")),
        _hash_lists(ends),
    ]
    nodes = known[0]
    for more in known[1:]:
        nodes = nodes.unionByName(more, allowMissingColumns=True)
    columns = ("parent", "depth", "chars", "conv_id", "n_ends", "n_children", "ends_sha256")
    nodes = nodes.groupBy("name").agg(*[F.max(c).alias(c) for c in columns])
    own = F.coalesce("n_ends", F.lit(0))
    totals = nodes.select(
        "name", "parent", "depth", "conv_id",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        own.alias("n_convs"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((own - 1) * F.col("chars")).alias("saved_tokens"),
    )
    for height, parts in reversed(levels):
        totals = written(_graft(totals, parts, height), "trie-totals")

    # The root is above the first level, which hangs from it.
    root_totals = (
        totals.where("depth <= 1")
        .groupBy(_root().alias("name"))
        .agg(
            F.min("depth").alias("depth"),
            *[F.max(F.when(F.col("depth") == 0, F.col(c))).alias(c) for c in ("n_children", "ends_sha256")],
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")],
        )
    )
    totals = totals.where("depth > 0").unionByName(root_totals, allowMissingColumns=True)
    parents = totals.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return totals.join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
