"""Which catalogue product a misspelled name most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.plans.prepare import product_master

MOST_EDITS = 2


def _piece(length: Column, number: int) -> tuple[Column, Column]:
    """Start and length of one of the pieces that a name of some length is cut into."""
    ends = [F.floor(length * k / (MOST_EDITS + 1)).cast("int") for k in (number, number + 1)]
    return ends[0], ends[1] - ends[0]


def _filed(name: Column) -> Column:
    """The pieces of a catalogue name, with the name's length and the piece's number."""
    length = F.char_length(name)
    pieces = []
    for number in range(MOST_EDITS + 1):
        start, size = _piece(length, number)
        pieces.append(F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring(name, start + 1, size).alias("piece")))
    return F.array(*pieces)


def _probes(typed: Column) -> Column:
    """What a typed name looks for: pieces of names up to two characters shorter or longer.

    Two edits leave one of three pieces whole. Edits before the piece move it, but no more
    than there are pieces before it, and those after it account for the rest of the
    difference in length.
    """
    probes = []
    for more in range(-MOST_EDITS, MOST_EDITS + 1):
        length = F.char_length(typed) + more
        for number in range(MOST_EDITS + 1):
            start, size = _piece(length, number)
            left = MOST_EDITS - number
            for shift in range(max(-number, -more - left), min(number, -more + left) + 1):
                found = F.substring(typed, start + shift + 1, size)
                fits = (length > 0) & (start + shift >= 0) & (F.char_length(found) == size)
                entry = F.struct(length.alias("length"), F.lit(number).alias("number"), found.alias("piece"))
                probes.append(F.when(fits, entry))
    return F.array_distinct(F.array_compact(F.array(*probes)))


def match_names(typed_names: DataFrame, products: DataFrame) -> DataFrame:
    """(typed_name, match_id, edits): the product that each typed name needs the fewest edits to become.

    An edit inserts, deletes or replaces one character. Names are compared in lower case and
    with single spaces, as in :func:`product_master`; ``typed_names`` holds them so in
    ``typed_name``. Ties go to the smallest product id. Catalogue names of fewer than two
    characters are left out, and so are typed names more than two edits from all others.
    """
    catalogue = (
        product_master(products)
        .where(F.char_length("name_key") >= 2)
        .groupBy("name_key")
        .agg(F.min("product_id").alias("match_id"))
    )
    filed = catalogue.select("name_key", "match_id", F.explode(_filed(F.col("name_key"))).alias("p"))
    typed = typed_names.select("typed_name").distinct()
    asked = typed.select("typed_name", F.explode(_probes(F.col("typed_name"))).alias("p"))
    edits = F.levenshtein("typed_name", "name_key", MOST_EDITS)
    return (
        asked.select("typed_name", "p.*")
        .join(filed.select("name_key", "match_id", "p.*"), ["length", "number", "piece"])
        .select("typed_name", "match_id", edits.alias("edits"))
        .where("edits >= 0")
        .groupBy("typed_name")
        .agg(F.min(F.struct("edits", "match_id")).alias("best"))
        .select("typed_name", "best.match_id", "best.edits")
    )
