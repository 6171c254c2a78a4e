"""Connected components of a table of links, wholly distributed.

Every round replaces links so that each points to a smaller neighbour of its
end, first looking at all neighbours, then at the smaller ones only.  Groups
turn into stars around their smallest member in a logarithmic number of
rounds.  Each round is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.storage import new_run_dir, write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b) except the smallest of its component."""
    run = new_run_dir(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_parquet(links, f"{run}/0")
    before, number = None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before, number = state, number + 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        rest = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = write_parquet(rest.union(least.select("a", F.col("least").alias("b"))).distinct(), f"{run}/{number}")
