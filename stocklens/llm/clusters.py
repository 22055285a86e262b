"""Groups of linked rows: connected components, and exact comparison of the members in blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that it reaches.

    Alternates two steps until nothing changes: each id hands its larger neighbours, then its
    smaller ones, to the smallest of them. Both keep the components and flatten them into stars in a
    number of rounds that grows with the logarithm of the longest path. A round is written down
    before the next one starts, and an id with many links is never gathered in one task: its smallest
    neighbour is aggregated, and the join back to its links can be split.
    """
    up = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    up, seen = materialize(up), None
    while True:
        state = up.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = up.union(up.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        up = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = up.groupBy("a").agg(F.min("b").alias("least"))
        handed = up.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = materialize(handed.union(smallest.select("a", "least")).distinct())
    stars = up.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(up.select("b", "b").distinct())


def in_blocks(members: DataFrame, most: int, tasks: int) -> DataFrame:
    """Spreads the members of clusters over blocks in which every pair of a cluster meets once.

    ``members`` has id and cluster. A cluster of more than about ``most`` members is cut into parts;
    there is a block for each part and one for each two parts. Adds ``block``, ``part`` (the member's
    own) and ``task``, by which several blocks are handled together; pairs within one part are to be
    compared only where all members of the block are of that part.
    """
    parts = F.ceil(F.count("*") / most).cast("int")
    sizes = members.groupBy("cluster").agg(parts.alias("parts"))
    return (
        members.join(sizes, "cluster")
        .withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumn("block", F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("task", F.pmod("block", F.lit(tasks)))
        .drop("cluster", "parts", "other")
    )


def likely_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The ``rows`` whose id is in ``members``, and a few others, without a shuffle of ``rows``.

    Ids are hashed to the bits of 2**20 words, so what is broadcast stays within 16 MB of words and numbers.
    With many more members than 2**26 bits, most rows pass; a join has to follow in any case.
    """
    place = F.xxhash64("id")
    word, bit = F.pmod(place, F.lit(1 << 20)), F.pmod(F.shiftright(place, 20), F.lit(64)).cast("int")
    words = members.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    at = rows.withColumn("_word", word).withColumn("_bit", bit)
    return at.join(F.broadcast(words), F.expr("_word = word and getbit(bits, _bit) = 1"), "left_semi").drop("_word", "_bit")


def joined_members(clusters: DataFrame, most: int, compared: Callable[[DataFrame], DataFrame], anchors: int = 50) -> DataFrame:
    """(id, component) of the ids that links join, for the members (id, cluster) of candidate clusters.

    ``compared`` takes (id, blocks) and returns the links (a, b) it finds among the ids of each block,
    enough of them to join all that are connected there. Every pair of a cluster is either compared or
    already joined through others, yet the copies of a member do not grow with its cluster:

    1. A cluster of more than about ``most`` members is cut into parts. The same few anchors take part in
       each of them, and so join the parts of one group.
    2. Only members outside the largest group found are then compared with the rest of their cluster.
    """
    sizes = clusters.groupBy("cluster").agg(_parts(F.count("*"), most).alias("parts"))
    sized = clusters.join(sizes, "cluster")
    anchor = (F.col("parts") > 1) & (F.pmod(F.xxhash64("id", F.lit("anchor")), F.col("parts") * max(1, most // anchors)) == 0)
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    own_part = F.array(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    parts = F.when(anchor, every_part).otherwise(own_part)
    first = sized.select("id", F.transform(parts, lambda part: F.xxhash64("cluster", part)).alias("blocks"))
    joined = materialize(connected_components(compared(first)))

    found = sized.where("parts > 1").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = found.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    largest = groups.groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        _parts(F.max("n"), most).alias("inside"),
        _parts(F.sum("n") - F.max("n"), most).alias("outside"),
    )
    apart = found.join(largest.where("outside > 0"), "cluster")
    block = lambda kind, a, b: F.xxhash64("cluster", F.lit(kind), a, b)
    outer, inner = (F.pmod(F.xxhash64("id"), F.col(side)).cast("int") for side in ("outside", "inside"))
    all_outer, all_inner = (F.sequence(F.lit(0), F.col(side) - 1) for side in ("outside", "inside"))
    with_largest = F.when(
        F.col("component") == F.col("largest"), F.transform(all_outer, lambda part: block("largest", part, inner))
    ).otherwise(
        F.concat(
            F.transform(all_inner, lambda part: block("largest", outer, part)),
            F.transform(all_outer, lambda part: block("others", F.least(outer, part), F.greatest(outer, part))),
        )
    )
    rest = materialize(apart.select("id", with_largest.alias("blocks")))
    if rest.isEmpty():
        return joined
    return connected_components(compared(rest).union(joined.select("id", "component")))


def _parts(members, most: int):
    return F.ceil(members / most).cast("int")
