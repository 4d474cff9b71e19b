"""Constant-time placement of rows on named shards, stable when shards come and go.

Every shard has its own preference order over the slots of a table whose size
is prime: it starts at one slot and steps by a fixed stride, which visits each
slot once.  Shards take turns claiming the next free slot they prefer until
the table is full, so all get the same number of slots within one.  A row goes
to the shard that owns the slot of its key's hash.  Without a shard, only that
shard's rows and a small part of the others move.

The table has ``slots`` rows whatever the input size, so it is broadcast.
Rows with equal keys, null keys included, share a shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot."""
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, from one to as many as there are slots")
    seeds = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest(), "big") for name in shards]
    place = [seed % slots for seed in seeds]
    stride = [(seed >> 64) % (slots - 1) + 1 for seed in seeds]
    owner, free = [-1] * slots, slots
    while True:
        for k in range(len(shards)):
            while owner[place[k]] >= 0:
                place[k] = (place[k] + stride[k]) % slots
            owner[place[k]] = k
            free -= 1
            if not free:
                return owner


def place_on_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``rows`` with the column ``shard``; a column of that name is replaced."""
    owners = rows.sparkSession.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, slots))], "`shard slot` int, `owning shard` string")
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int")
    return (rows.withColumn("shard", slot).join(F.broadcast(owners), F.col("shard") == F.col("shard slot"))
            .withColumn("shard", F.col("owning shard")).drop("shard slot", "owning shard"))
