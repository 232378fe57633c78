"""Stable placement of documents on shards through a fixed lookup table.

Every shard has its own preference order over the slots of a table of prime size, and the shards
take turns in claiming their next free slot.  A document hashes to a slot and goes to the shard
that owns it.  When a shard is added or removed only about its own part of the documents moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime, so that every step length visits every slot


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner (position in ``shards``) of each slot; slots per shard differ by one at most.

    ``size`` must be prime and at least the number of shards.  Shard names must differ.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most the table size")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    step = [int.from_bytes(d[8:], "big") % (size - 1) + 1 if size > 2 else 1 for d in digests]
    wish = [int.from_bytes(d[:8], "big") % size for d in digests]
    owner = [-1] * size
    free = size
    while True:
        for shard in range(len(shards)):
            while owner[wish[shard]] >= 0:
                wish[shard] = (wish[shard] + step[shard]) % size
            owner[wish[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(documents: DataFrame, shards: Sequence[str], size: int = TABLE_SIZE, column: str = "shard") -> DataFrame:
    """``documents`` with the name of each row's shard in ``column``, which replaces one of that name.

    The place depends on doc_id alone, so repeated rows stay together; rows without a doc_id are
    placed by their text.  No row is dropped and an empty table stays empty.  The lookup table has
    ``size`` rows whatever the input, hence the broadcast.
    """
    kept = [c for c in documents.columns if c.lower() != column.lower()]
    slot, name = (f"_{x}_of_{'_'.join(kept)}" for x in ("slot", "shard"))  # longer than any column, so new
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    owners = fill_slots(shards, size)
    table = documents.sparkSession.createDataFrame(
        pa.table({slot: pa.array(range(size), pa.int64()), name: [shards[i] for i in owners]}))
    placed = documents.select(*kept, F.pmod(key, F.lit(size)).alias(slot)).join(F.broadcast(table), slot)
    return placed.select(*kept, F.col(name).alias(column))
