"""Mixing of sources to target weights.

A source's weight is its share of all tokens raised to an exponent and normalised: 1 keeps the
natural shares, 0 makes all sources equal. The exponent is found by bisection, in many parts at a
time, so that the weights reach an entropy, unless a source would then be repeated too often. The
weights become a reading order of documents: each source is read in epochs, an epoch deals its
documents anew into blocks of bounded size, and the last epoch ends where the source's token budget is
used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocklens.session import materialize

BLOCK_TOKENS = 200_000
MOST_REPEATS = 4.0
SEARCH_POINTS = 32  # exponents tried in one pass over the sources
SEARCH_PASSES = 6
SEED = 17


def mixing_budgets(
    totals: DataFrame, budget_share: float | None = 1.0, evenness: float = 1.0, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """Adds ``budget``, the tokens to read, to each source with its ``total`` of tokens.

    ``evenness`` is the target entropy as a share of that of equal weights; natural shares that are
    more even stay as they are. No source is read more than ``most_repeats`` times. The budgets are
    ``budget_share`` of all tokens; if it is None, they are the smallest that read every document at
    least once. Sources without tokens are left out. There may be any number of sources: the search for
    the exponent sees only their sums.
    """
    totals = totals.where("total > 0")
    n, largest, smallest, together = totals.agg(F.count("*"), F.max("total"), F.min("total"), F.sum("total")).first()
    if not n:
        return totals.withColumn("budget", F.lit(0.0))
    size = F.col("total") / F.lit(largest)

    def sums(exponents: list[float]) -> list[tuple[float, float]]:
        """For each exponent, the sum of the raised sizes, and that of their products with the logarithms."""
        raised = [F.pow(size, F.lit(e)) for e in exponents]
        found = totals.agg(*map(F.sum, raised), *(F.sum(x * F.log(size)) for x in raised)).first()
        return list(zip(found[: len(raised)], found[len(raised) :]))

    def to_read(raised: float) -> float:
        return largest * raised if budget_share is None else budget_share * together

    def allowed(exponent: float, raised: float, logs: float) -> bool:
        entropy = math.log(raised) - exponent * logs / raised
        # The smallest source is repeated most.
        repeats = to_read(raised) / (raised * largest) * (smallest / largest) ** (exponent - 1)
        return entropy < evenness * math.log(n) and repeats <= most_repeats

    # Entropy and repetition fall as the exponent grows: find the smallest one that is allowed, or 1.
    low, high = 0.0, 1.0
    for _ in range(SEARCH_PASSES):
        points = [low + (high - low) * i / SEARCH_POINTS for i in range(1, SEARCH_POINTS)]
        fits = [allowed(e, *found) for e, found in zip(points, sums(points))]
        first = fits.index(True) if True in fits else len(points)
        low, high = [low, *points][first], [*points, high][first]
    (raised, _), = sums([high])
    budget = F.pow(size, F.lit(high)) * F.lit(to_read(raised) / raised)
    return totals.withColumn("budget", F.least(budget, F.col("total") * F.lit(float(most_repeats))))


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _deal(seed: int = SEED) -> Column:
    """The number that deals a document to one of the blocks of an epoch."""
    return F.xxhash64("doc_id", "n_tokens", "epoch", F.lit(seed))


def _turn(seed: int = SEED) -> Column:
    """The order of documents in a block."""
    return F.xxhash64(_deal(seed))


def mixed_order(
    docs: DataFrame,
    budget_share: float | None = 1.0,
    evenness: float = 0.98,
    most_repeats: float = MOST_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """The reading order: a row per reading of a document, with doc_id, source, n_tokens, epoch, block, place.

    Ordering by ``place`` (0 to 1) interleaves the sources by their weights. Tokens are words
    separated by white space. ``budget_share`` gives the budget as a share of all tokens; None reads
    everything at least once. A null source is a source of its own; documents without words have no
    tokens and are read once per full epoch. Repeated rows are read as often as they occur.
    """
    rows = docs.select(
        "doc_id",
        "source",
        F.coalesce("source", F.lit("")).alias("from"),
        _words("text").alias("n_tokens"),
    )
    totals = materialize(rows.groupBy("from").agg(F.sum("n_tokens").alias("total")))
    plan = mixing_budgets(totals, budget_share, evenness, most_repeats).select(
        "from",
        "total",
        F.round("budget").cast("long").alias("budget"),
        F.ceil(F.col("total") / BLOCK_TOKENS).alias("blocks"),
    )
    read = rows.join(plan, "from").withColumn(
        "epoch", F.explode(F.expr("sequence(0, greatest(cast(ceil(budget / total) as int), 1) - 1)"))
    )
    read = read.withColumn("block", F.pmod(_deal(seed), "blocks"))
    sizes = read.groupBy("from", "epoch", "block").agg(F.sum("n_tokens").alias("size"))
    in_epoch = Window.partitionBy("from", "epoch").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    starts = sizes.withColumn("block_start", F.sum("size").over(in_epoch) - F.col("size")).drop("size")
    in_block = Window.partitionBy("from", "epoch", "block").orderBy(_turn(seed), "doc_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    before = F.sum("n_tokens").over(in_block) - F.col("n_tokens")
    return (
        read.withColumn("before", before)
        .join(starts, ["from", "epoch", "block"])
        .withColumn("at", F.col("epoch") * F.col("total") + F.col("block_start") + F.col("before"))
        .where("at < budget")
        .select("doc_id", "source", "n_tokens", "epoch", "block", (F.col("at") / F.col("budget")).alias("place"))
    )


def mixed_documents(docs: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``docs`` with documents of small sources repeated, up to ``most_repeats`` times on average.

    Every row stays at least once, also one without words, source or doc_id; those without a doc_id are
    never repeated. A source is read in order, so its last reading tells for each of its documents how
    often it was read, and the texts need no shuffle.
    """
    order = mixed_order(docs, budget_share=None, most_repeats=most_repeats)
    last = order.groupBy(F.coalesce("source", F.lit("")).alias("from")).agg(
        F.max(F.struct("epoch", "block", _turn().alias("turn"), "doc_id")).alias("last"),
        F.ceil(F.sum(F.when(F.col("epoch") == 0, F.col("n_tokens"))) / BLOCK_TOKENS).alias("blocks"),
    )
    last = materialize(last.where("last.epoch > 0"))  # documents of other sources are read once
    rows = docs.select(F.coalesce("source", F.lit("")).alias("from"), F.struct("*").alias("row")).join(last, "from", "left")
    rows = rows.select(
        "row", "last", "blocks", "last.epoch", "row.doc_id", F.when(F.col("last").isNotNull(), _words("row.text")).alias("n_tokens")
    )
    own = F.struct("epoch", F.pmod(_deal(), "blocks").alias("block"), _turn().alias("turn"), "doc_id")
    times = F.when(F.col("doc_id").isNotNull(), F.col("epoch") + (own <= F.col("last")).cast("int"))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.greatest(times, F.lit(1))))).select("row.*")
