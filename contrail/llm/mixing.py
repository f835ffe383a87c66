"""Mixing sources to target weights along a training run.

Each source has a weight that changes with training progress, given as points
of a line (``source, progress, weight``; progress from 0 to 1).  The integral
of that line is the source's share of the word budget, and its running
integral, scaled to the source's target, says how many of its words the run
has asked for at any moment.  A source hands out its documents in a seeded
shuffled order, again from the start when they run out, so the words ahead of
a document tell the moment at which it is due: its training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.text import by_document, word_count

#: Documents whose word counts are summed in one window partition, about.
ROWS_PER_PART = 4096


def _integrals(schedules: DataFrame) -> DataFrame:
    """Per source: its weight (the whole integral) and the pieces of its line in order."""
    knots = Window.partitionBy("source").orderBy("progress")
    pieces = schedules.select(
        "source",
        F.col("progress").alias("at"),
        F.lead("progress").over(knots).alias("until"),
        F.col("weight").alias("w0"),
        F.lead("weight").over(knots).alias("w1"),
    ).where("until > at")
    area = (F.col("until") - F.col("at")) * (F.col("w0") + F.col("w1")) / 2
    running = F.sum(area).over(Window.partitionBy("source").orderBy("at"))
    return (
        pieces.withColumn("before", running - area)
        .groupBy("source")
        .agg(
            F.sum(area).alias("weight"),
            F.sort_array(F.collect_list(F.struct("before", "at", "until", "w0", "w1"))).alias("pieces"),
        )
    )


def _progress_at(demand: Column, pieces: Column) -> Column:
    """Invert the running integral: the progress at which it reaches ``demand``."""
    piece = F.element_at(F.filter(pieces, lambda p: (p["before"] <= demand) | (p["before"] == 0)), -1)
    rest = demand - piece["before"]
    slope = (piece["w1"] - piece["w0"]) / (piece["until"] - piece["at"])
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * slope * rest, F.lit(0.0)))
    step = F.coalesce(F.try_divide(2 * rest, piece["w0"] + root), F.lit(0.0))
    return F.least(piece["at"] + step, piece["until"])


def source_targets(sizes: DataFrame, schedules: DataFrame, budget: float, most: float) -> DataFrame:
    """Words to take from each source, given ``sizes`` (``source, source_size``).

    The budget (a multiple of all words) is shared by weight.  No source gives
    more than ``most`` times its words; what is left over is shared among the
    others by weight.  With sources in order of the share at which they reach
    their limit, that common share is the largest of the shares left after
    each limit is paid, so no repeated passes are needed.
    """
    limits = sizes.join(_integrals(schedules), sizes["source"].eqNullSafe(schedules["source"]), "left").select(
        sizes["source"],
        "source_size",
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        "pieces",
        (F.col("source_size") * most).alias("limit"),
    )
    filling = Window.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), F.col("source"))
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        limits.withColumn("share", F.when(F.col("weight") > 0, F.try_divide(left, open_weight)))
        .withColumn("share", F.max("share").over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("share") * F.col("weight")), F.lit(0.0)))
        .drop("share", "limit")
    )


def mix(documents: DataFrame, schedules: DataFrame, budget: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often and when each document is trained on; one row per input row.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    wanted of its source), ``taken`` (words of this document within the target,
    repeats counted) and ``positions`` (one training position from 0 to 1 for
    each time it comes up).  A source's last document may be only partly within
    the target; it still has a position, since texts are never cut.

    A null text has no words and is never taken; a null source is a source of
    its own; a source without a schedule has weight 0; repeated rows share the
    source's words like any others.  Other columns are ignored.  The order is a
    hash of ``doc_id`` and ``seed``, so reruns agree.
    """
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    ).checkpoint()
    parts = sized.count() // ROWS_PER_PART + 1
    sized = sized.withColumn("part", F.pmod("draw", F.lit(parts)))
    part_words = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(
        part_words.groupBy("source").agg(F.sum("part_size").alias("source_size")), schedules, budget, most
    )
    ahead = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    placed = part_words.select(F.col("source").alias("of"), F.col("part").alias("in_part"), ahead.alias("ahead"))
    placed = placed.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")

    in_order = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size")
    within = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    wanted = F.floor("target")
    rounds = F.coalesce(F.floor(F.try_divide(wanted, F.col("source_size"))), F.lit(0))
    last = F.greatest(F.least(wanted - rounds * F.col("source_size") - F.col("start"), F.col("size")), F.lit(0))
    times = F.when(F.col("size") > 0, rounds + (last > 0).cast("long")).otherwise(F.lit(0)).cast("int")
    positions = F.transform(
        F.sequence(F.lit(0), F.col("times") - 1),
        lambda k: _progress_at((k * F.col("source_size") + F.col("start")) / F.col("target") * F.col("weight"), F.col("pieces")),
    )
    return (
        sized.withColumn("within", within)
        .join(placed, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
        .withColumn("start", F.col("ahead") + F.col("within"))
        .withColumn("times", times)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (rounds * F.col("size") + last).cast("long").alias("taken"),
            F.when(F.col("times") > 0, positions).otherwise(F.array().cast("array<double>")).alias("positions"),
        )
    )


def in_training_order(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as training reads them: sorted by position, repeated or left out as mixed."""
    due = by_document(documents, mixed.where(F.size("positions") > 0))
    due = due.withColumn("_position", F.explode("_decision.positions"))
    return due.repartitionByRange("_position").sortWithinPartitions("_position").select(*documents.columns)


def weights_in_turn(documents: DataFrame, weights: list[float], tilt: float = 0.5) -> DataFrame:
    """Schedules that give the sources, in code point order with null last, these weights in turn.

    Every other source fades in and the rest fade out: a weight runs from
    ``1 - tilt`` to ``1 + tilt`` times its mean, or back.
    """
    sources = documents.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    lean = F.when(place % 2 == 0, F.lit(tilt)).otherwise(F.lit(-tilt))
    ends = F.array(
        F.struct(F.lit(0.0).alias("progress"), (weight * (1 - lean)).alias("weight")),
        F.struct(F.lit(1.0).alias("progress"), (weight * (1 + lean)).alias("weight")),
    )
    return sources.select("source", ends.alias("ends")).select("source", F.inline("ends"))
