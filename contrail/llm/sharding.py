"""Stable placement of rows on shards by a lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the first slot of its order that is still
free, until the table is full.  A row's key hashes to a slot, and the slot
names the shard.  Shards differ by at most one slot, and when a shard joins or
leaves, most slots keep their shard, so most rows stay where they are.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fill_table(shards: list[str], slots: int = 65_537) -> list[int]:
    """The shard (its place in ``shards``) of every slot; ``slots`` must be a prime above their number."""
    if not shards or slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("there must be shards, and a prime number of slots above theirs")
    table, free = [-1] * slots, slots
    slot = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    while True:
        for shard in range(len(shards)):
            while table[slot[shard]] >= 0:
                slot[shard] = (slot[shard] + step[shard]) % slots
            table[slot[shard]] = shard
            free -= 1
            if not free:
                return table


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = 65_537, column: str = "shard") -> DataFrame:
    """Add the name of each row's shard as ``column``, replacing one of that name.

    Equal keys share a shard; null keys count as equal.  The table has
    ``slots`` rows whatever the data's size, about 1 MB, so it is broadcast.
    """
    table = ",".join(map(str, fill_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    lookup = (
        SparkSession.active()
        .range(1)
        .select(F.posexplode(F.split(F.lit(table), ",")).alias("table_slot", "place"))
        .select("table_slot", F.element_at(names, F.col("place").cast("int") + 1).alias("table_shard"))
    )
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    found = rows.join(F.broadcast(lookup), slot == F.col("table_slot"), "left")
    return found.withColumn(column, F.col("table_shard")).drop("table_slot", "table_shard")
