"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  The documents of a source have expected
numbers of copies in proportion to their weights, none above ``MAX_COPIES``, whose words
add up to the target.  By default short texts have half the weight of others.  Whole copies
are certain.  For the fraction left over, documents are ranked by random odds over
inclusion odds and taken in that order until the source's target is reached, so the
sample has a fixed size in words and each document keeps its own probability.

No source is ranked as a whole in one task: sizes are summed in bins of the rank, and
only the bin in which a target is crossed is ordered row by row.

Texts without words have size 0.  A null source is a source of its own, ordered last.
The random odds come from a hash of ``doc_id``, so reruns agree and repeated rows
share their fate.  Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.llm.words import whole_text, word_count
from termgrove.session import broadcast_if_bounded, checkpoint_table

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)
BINS = 4096
SHORT_CHARS = 500


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source its size and target: shares by weight, none above ``max_copies`` times its size.

    Sources take the weights in turn, in code-point order.  What a full source cannot
    take is shared by weight among the others.
    """
    everything = Window.orderBy(F.asc_nulls_last("source"))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights)))
    weighted = by_source.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn(
        "full_at", max_copies * F.col("source_size") / F.col("weight")
    )
    # Filling all sources at one level per weight, those with the lowest full_at are full first.
    before = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = (F.sum("source_size").over(whole) - max_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    leveled = weighted.withColumn("level", level)
    final = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(whole)
    return leveled.withColumn("final", final).select(
        "source",
        "source_size",
        F.least(max_copies * F.col("source_size").cast("double"), F.coalesce("final", F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def document_weight() -> Column:
    """Half the weight for texts of fewer than ``SHORT_CHARS`` characters."""
    return F.when(F.length(whole_text()) < SHORT_CHARS, F.lit(0.5)).otherwise(F.lit(1.0))


def _with_levels(targets: DataFrame, sizes: DataFrame, max_copies: int) -> DataFrame:
    """``targets`` with ``level``, the expected copies of a document of weight 1 in each source.

    If only the heaviest weights were cut to ``max_copies``, the rest would have to reach
    the target at some level.  No such level exceeds the true one, and that of the weights
    which really are cut equals it, so the largest is taken.
    """
    by_weight = sizes.groupBy(F.col("source").alias("of"), "weight").agg(F.sum("size").alias("size"))
    heaviest = Window.partitionBy("source").orderBy(F.desc("weight"))
    cut = F.coalesce(F.sum("size").over(heaviest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("size") * F.col("weight")).over(heaviest.rowsBetween(0, Window.unboundedFollowing))
    return (
        targets.join(by_weight, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("level", F.try_divide(F.col("target") - max_copies * cut, rest))
        .groupBy("source", "source_size", "target")
        .agg(F.coalesce(F.max("level"), F.lit(0.0)).alias("level"))
    )


def _rank(doc_id: Column, expected: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1; null where no fraction is left."""
    u = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    p = expected - F.floor(expected)
    random_odds, inclusion_odds = u / (1 - u), F.try_divide(p, 1 - p)
    ratio = F.try_divide(random_odds, inclusion_odds)  # null for p = 0
    return ratio / (1 + ratio)


def _bin(rank: Column) -> Column:
    return F.floor(rank * BINS)


def _order(rank: Column, doc_id: Column) -> Column:
    return F.struct(rank.alias("rank"), doc_id.alias("id"))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; a null source matches itself."""
    return rows.join(
        broadcast_if_bounded(per_source.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")


def _ranked(rows: DataFrame, max_copies: int, seed: int) -> DataFrame:
    expected = F.least(F.lit(float(max_copies)), F.col("level") * F.col("weight"))
    return rows.withColumn("expected", expected).withColumn("rank", _rank(F.col("doc_id"), F.col("expected"), seed))


def _crossing_bins(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """Per source the bin in which it reaches its target, and the words still open there."""
    bins = rows.groupBy("source", _bin(F.col("rank")).alias("bin")).agg(
        F.sum(F.floor("expected") * F.col("size")).alias("certain"), F.sum("size").alias("size")
    )
    of_source = Window.partitionBy("source")
    before = of_source.orderBy(F.asc_nulls_first("bin")).rowsBetween(Window.unboundedPreceding, -1)
    passed = F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("size"))).over(before), F.lit(0))
    counted = bins.withColumn("passed", passed).withColumn("all_certain", F.sum("certain").over(of_source))
    return (
        _with_source(counted, goals.select("source", "target"))
        .withColumn("open", F.col("target") - F.col("all_certain") - F.col("passed"))
        .where("bin is not null and open > 0 and open <= size")
        .select("source", F.col("bin").alias("cut_bin"), "open")
    )


def sampling_plan(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Per source its target, the copies expected per weight and the last rank taken.

    ``sizes`` has doc_id, source, size and a positive ``weight`` of few distinct values.
    """
    goals = checkpoint_table(_with_levels(targets, sizes, max_copies), "mix-targets")
    rows = _ranked(_with_source(sizes, goals), max_copies, seed)
    crossing = checkpoint_table(_crossing_bins(rows, goals), "mix-crossing")
    in_bin = _with_source(rows, crossing).where(_bin(F.col("rank")) == F.col("cut_bin"))
    running = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        in_bin.withColumn("reached", F.sum("size").over(running))
        .where("reached - size / 2 <= open")
        .groupBy("source")
        .agg(F.max(_order(F.col("rank"), F.col("doc_id"))).alias("last"))
    )
    ends = crossing.join(cuts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
    ends = ends.select(F.col("source").alias("of"), "cut_bin", "last")
    return checkpoint_table(goals.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``rows`` (doc_id, source, weight) with the number of copies that the mix takes of each."""
    ranked = _ranked(_with_source(rows, plan), max_copies, seed)
    bin_ = _bin(F.col("rank"))
    taken = (bin_ < F.col("cut_bin")) | ((bin_ == F.col("cut_bin")) & (_order(F.col("rank"), F.col("doc_id")) <= F.col("last")))
    return ranked.withColumn("copies", F.floor("expected") + F.when(taken, 1).otherwise(0))


def document_sizes(docs: DataFrame, weight: Column) -> DataFrame:
    return checkpoint_table(docs.select("doc_id", "source", weight.alias("weight"), word_count(whole_text()).alias("size")), "mix-sizes")


def mix_sizes(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken of it."""
    sizes = document_sizes(docs, document_weight() if weight is None else weight)
    plan = sampling_plan(sizes, source_targets(sizes))
    return with_copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies"
    )


def mix(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged."""
    weight = document_weight() if weight is None else weight
    sizes = document_sizes(docs, weight)
    plan = sampling_plan(sizes, source_targets(sizes))
    rows = docs.select("doc_id", "source", weight.alias("weight"), F.struct("*").alias("doc"))
    return with_copies(rows, plan).where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
