"""Connected components of a link table, by turning links into stars round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id, component_id``: for every id in a link, the smallest id reachable from it.

    ``links`` has two columns of ids; direction, repeats and links to itself don't matter.
    Every round ties the larger neighbours of each id to its smallest neighbour, then the
    smaller ones, until each component is one star around its smallest id. The number of
    rounds grows with the logarithm of the number of ids. Nothing but a count and a checksum
    reaches Spark's driver, and each round starts from a stored table.
    """
    a, b = links.columns[:2]
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = stored(links.distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.select(F.col("high").alias("id"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = both.groupBy("id").agg(F.min("other").alias("least")).withColumn("least", F.least("id", "least"))
        larger = both.filter("other > id").join(least, "id").select(F.col("other").alias("id"), F.col("least").alias("other"))
        least = larger.groupBy("id").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "id").filter("other <> least").select("other", "least")
        links = stored(smaller.union(least).toDF("high", "low").distinct(), "links")
        state, before = _state(links), state
        if state == before:
            break
    return links.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
        links.select("low", "low").distinct()
    )
