"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursepulse.llm.common import checkpointed, join_frequent


def _pairs(rows: DataFrame, *pairs: tuple[str, str], names: tuple[str, str] = ("node", "to")) -> DataFrame:
    """One row for each of `pairs` of columns of every row; other columns are left out."""
    one = [F.struct(F.col(a).alias(names[0]), F.col(b).alias(names[1])) for a, b in pairs]
    return rows.select(F.explode(F.array(*one)).alias("pair")).select("pair.*")


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for every node of `links` (two long columns).

    Alternates two steps until nothing changes. First every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Both keep
    components together and turn each into a star around its smallest node in a
    number of rounds that grows with the logarithm of its size. Each step is
    checkpointed, so that no plan holds more than one. Links to itself and links with
    a null are ignored; repeated links count once; no links give no rows.
    """
    a, b = links.columns
    apart = F.col("node") != F.col("to")
    links = checkpointed(links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
                         .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).filter(apart).distinct())
    state = None
    while True:
        both = _pairs(links, ("node", "to"), ("to", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"), F.count("*").alias("n"))
        links = checkpointed(join_frequent(both, checkpointed(smallest), ["node"], "n", "to").filter(F.col("to") > F.col("node"))
                             .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        smallest = links.groupBy("node").agg(F.min("to").alias("least"), F.count("*").alias("n"))
        met = join_frequent(links, checkpointed(smallest), ["node"], "n", "to")
        links = checkpointed(_pairs(met, ("node", "least"), ("to", "least")).filter(apart).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return _pairs(links, ("node", "to"), ("to", "to"), names=("node", "component")).distinct()
