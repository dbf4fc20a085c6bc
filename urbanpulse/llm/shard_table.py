"""Assignment of rows to shards through a permutation-filled lookup table.

The table has a prime number of slots. Each shard prefers the slots in an order of its own,
and the shards take turns claiming their next free one until none is left. So every shard gets
the same number of slots, give or take one, and when a shard is added or removed few of the
other slots change hands. A row is placed by one lookup of its key's slot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position of its shard in ``shards``.

    ``slots`` must be prime, so that each shard's steps visit every slot, and at least as many
    as the shards, whose names must differ.
    """
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must have different names and at least a slot each")
    places, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "little") % slots)
        steps.append(int.from_bytes(digest[8:16], "little") % (slots - 1) + 1)
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        table[places[shard]] = shard
    return table


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows (slot, shard)."""
    owners = ",".join(map(str, fill_slots(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    return (spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def assign_shards(rows: DataFrame, key_column: str, shards: list[str],
                  slots: int = SLOTS) -> DataFrame:
    """One row per input row: its key, slot and shard.

    The lookup table is broadcast; its size is fixed by ``slots``. Equal keys share a shard, and a
    null key has a slot like any other. An empty table gives no rows. Other columns are ignored.
    """
    keyed = rows.select(F.col(key_column).alias("key"),
                        F.pmod(F.xxhash64(F.col(key_column).cast("string")), F.lit(slots))
                        .cast("int").alias("slot"))
    return (keyed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot")
            .select(F.col("key").alias(key_column), "slot", "shard"))
