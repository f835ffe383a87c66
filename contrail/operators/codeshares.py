"""Physical flights behind the codes under which they are sold.

A record names its own code and, for a codeshare, the operator's.  Such pairs
form chains, so the codes of one physical flight are those that pairs connect,
however many steps apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_connected(pairs: DataFrame) -> DataFrame:
    """``node`` and ``least``, the smallest node that pairs (``a``, ``b``) connect it with.

    In each round a node takes the smallest value among its neighbours, and
    then that value's own, so chains shorten by more than half.  Every round is
    written to the shared folder: a lost executor costs one round.
    """
    both = pairs.where("a != b").select("a", "b")
    both = both.union(both.select("b", "a")).distinct().checkpoint()
    known = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("least")).checkpoint()
    while True:
        near = both.join(known.toDF("b", "seen"), "b").groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen"))
        closer = known.join(near, "node").select("node", "least", F.least("least", "seen").alias("step"))
        onward = known.toDF("step", "onward")
        moved = closer.join(onward, "step").select("node", F.least("step", "onward").alias("to"), "least").checkpoint()
        known = moved.select("node", F.col("to").alias("least"))
        if moved.where("to != least").isEmpty():
            return known


def physical_flights(records: DataFrame) -> DataFrame:
    """Every code of a flight day and departure airport with the id of its physical flight.

    ``flight_id`` is the smallest of the flight's codes, ``codes`` how many it
    has, and ``records`` how many records carry this code as their own.
    """
    own, operator = F.col("flight.iata"), F.col("flight.codeshared.flight_iata")
    day = records.select("flight_date", F.col("departure.iata").alias("dep_airport"), own.alias("own"), operator.alias("operator"))
    day = day.where("flight_date IS NOT NULL AND dep_airport IS NOT NULL")
    named = day.groupBy("flight_date", "dep_airport", "own", "operator").agg(F.count("*").alias("n")).checkpoint()
    node = lambda code: F.struct("flight_date", "dep_airport", F.col(code).alias("code"))
    pairs = named.where("own IS NOT NULL AND operator IS NOT NULL").select(node("own").alias("a"), node("operator").alias("b"))
    each = named.select(node("own").alias("node"), "n").union(named.select(node("operator"), F.lit(0)))
    codes = each.where("node.code IS NOT NULL").groupBy("node").agg(F.sum("n").alias("records"))
    joined = codes.join(smallest_connected(pairs), "node", "left").withColumn("flight", F.coalesce("least", "node")).checkpoint()
    sizes = joined.groupBy("flight").agg(F.count("*").alias("codes"))
    return joined.join(sizes, "flight").select("node.*", F.col("flight.code").alias("flight_id"), "codes", "records")
