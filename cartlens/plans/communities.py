"""Groups of products that are bought together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.components import connected_components
from cartlens.operators.pairs import pair_counts
from cartlens.operators.reshape import part_count, whole_groups
from cartlens.sources.storage import new_output_folder, write_table


def _whole(column: Column) -> Column:
    return column.cast("decimal(19,0)")


def product_companions(order_lines: DataFrame, least_baskets: int = 10) -> DataFrame:
    """(product_id, companion_id, lift): the product most typically bought with each one.

    It is the one of highest lift among those in at least ``least_baskets`` common baskets and
    more of them than chance gives; ties go to more common baskets, then to the smaller id.
    Products without one have NULLs. Repeated lines and repeated products of a basket count once.
    """
    spark = order_lines.sparkSession
    lines = order_lines.select("order_id", "product_id").where("product_id IS NOT NULL")
    items = whole_groups(lines, "order_id", part_count(order_lines)).distinct()
    held = write_table(
        items.groupBy("product_id").agg(F.count(F.lit(1)).alias("held")), new_output_folder(spark, "held")
    )
    baskets = lines.agg(F.count_distinct("order_id")).first()[0]
    frequent = pair_counts(order_lines, "order_id", "product_id", "both", at_least=least_baskets, repeats=False)
    for side in (1, 2):
        frequent = frequent.join(
            held.select(F.col("product_id").alias(f"product_id_{side}"), F.col("held").alias(f"held_{side}")),
            f"product_id_{side}",
        )
    # Whole numbers, so that equal lifts compare as equal.
    liked = frequent.where(_whole(F.col("both")) * _whole(F.lit(baskets)) > _whole(F.col("held_1")) * _whole(F.col("held_2")))
    sides = [
        F.struct(
            F.col(f"product_id_{a}").alias("product_id"), F.col(f"product_id_{b}").alias("companion_id"),
            F.col(f"held_{a}").alias("held"), F.col(f"held_{b}").alias("companion_held"), "both",
        )
        for a, b in ((1, 2), (2, 1))
    ]
    directed = liked.select(F.explode(F.array(*sides)).alias("p")).select("p.*")
    # A product's lifts rank like both / companion_held. Shares of less than ten billion
    # baskets that differ do so within 20 decimal places.
    scale = F.lit("1" + 21 * "0").cast("decimal(22,0)")
    share = F.col("both").cast("decimal(11,0)") * scale / F.col("companion_held").cast("decimal(11,0)")
    best = directed.groupBy("product_id").agg(
        F.max(F.struct(share.alias("share"), "both", -F.col("companion_id"), "held", "companion_held", "companion_id")).alias("best")
    )
    lift = F.col("best.both").cast("double") * baskets / (F.col("best.held").cast("double") * F.col("best.companion_held"))
    companions = best.select("product_id", F.col("best.companion_id").alias("companion_id"), lift.alias("lift"))
    return held.select("product_id").join(companions, "product_id", "left")


def product_communities(order_lines: DataFrame, least_baskets: int = 10) -> DataFrame:
    """Every sold product with its companion and the community that chains of companions form.

    A community is named by its smallest product. A product that is nobody's companion and
    has none itself is a community of its own.
    """
    spark = order_lines.sparkSession
    companions = write_table(
        product_companions(order_lines, least_baskets), new_output_folder(spark, "companions")
    )
    links = companions.where("companion_id IS NOT NULL").select(
        F.col("product_id").alias("a"), F.col("companion_id").alias("b")
    )
    found = connected_components(links).withColumnRenamed("node", "product_id")
    placed = companions.join(found, "product_id", "left").withColumn(
        "community_id", F.coalesce("component", "product_id")
    )
    sizes = placed.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return placed.join(sizes, "community_id").select(
        "product_id", "companion_id", "lift", "community_id", "community_size"
    )
