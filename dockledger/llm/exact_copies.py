"""Finding documents with equal texts through an index of live texts, which can grow and shrink.

The index has one key per different text: its digest, its first document and how many documents have it.
Keys are dealt out by digest, and each task keeps its share in a cuckoo filter.  Most new texts are told
from the known ones by their fingerprint alone.  Where a fingerprint fits, the digest stored with it decides.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.config import saved
from dockledger.llm.batches import slices
from dockledger.llm.columns import WHITE_SPACE_CLASS

KEYS_PER_TASK = 250_000
BIG_GROUPS = 10_000
ROWS = 10_000


class CuckooFilter:
    """Fingerprints in buckets of four, each with its key beside it: (digest, first document, live documents).

    A digest may lie in two buckets.  If both are full, a key moves to its other bucket to make room.  If
    that goes on for too long, the filter doubles and takes in its stored keys again.
    """

    SIZE, MOVES = 4, 200

    def __init__(self, buckets: int = 1024) -> None:
        """``buckets`` is a power of two."""
        self.buckets = buckets
        self.marks = array("H", [0]) * (buckets * self.SIZE)
        self.stored = [None] * (buckets * self.SIZE)

    def keys(self) -> Iterator[tuple]:
        return (key for key in self.stored if key)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """The fingerprint, never 0, and the first slots of both buckets."""
        mark = int.from_bytes(digest[:2], "big") or 1
        bucket = int.from_bytes(digest[2:8], "big") % self.buckets
        return mark, bucket * self.SIZE, (bucket ^ mark * 0x5BD1E995 % self.buckets) * self.SIZE

    def _slots(self, mark: int, buckets: Iterable[int]) -> Iterator[int]:
        return (slot for first in buckets for slot in range(first, first + self.SIZE) if self.marks[slot] == mark)

    def _find(self, digest: bytes) -> int | None:
        mark, *buckets = self._places(digest)
        return next((slot for slot in self._slots(mark, buckets) if self.stored[slot][0] == digest), None)

    def _put(self, key: tuple) -> None:
        left = None
        for move in range(self.MOVES):
            mark, *buckets = self._places(key[0])
            free = next(self._slots(0, buckets), None)
            slot = free if free is not None else buckets[buckets[0] == left] + key[0][move % 32] % self.SIZE
            self.marks[slot], self.stored[slot], key = mark, key, self.stored[slot]
            if free is not None:
                return
            left = slot - slot % self.SIZE
        keys = [*self.keys(), key]
        self.__init__(2 * self.buckets)
        for key in keys:
            self._put(key)

    def insert(self, digest: bytes, first: tuple, live: int) -> None:
        """Add ``live`` documents with this text; ``first`` sorts before the others of them."""
        slot = self._find(digest)
        if slot is None:
            self._put((digest, first, live))
        else:
            self.stored[slot] = digest, min(first, self.stored[slot][1]), self.stored[slot][2] + live

    def delete(self, digest: bytes, live: int) -> None:
        """Take ``live`` documents out.  A text that no document has any more frees its slot; an unknown one changes nothing."""
        slot = self._find(digest)
        if slot is None:
            return
        _, first, known = self.stored[slot]
        if known > live:
            self.stored[slot] = digest, first, known - live
        else:
            self.marks[slot], self.stored[slot] = 0, None


def _changes(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(digest, document, change of the count); documents sort by id, null last, then by row."""
    digests, ids, rows, live = (batch[c].to_pylist() for c in ("digest", "first_id", "first_row", "live"))
    return ((d, (i is None, i, r), n) for d, i, r, n in zip(digests, ids, rows, live))


def _batch(keys: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"digest": d, "first_id": i, "first_row": r, "live": n} for d, (_, i, r), n in keys], schema)


def _combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One change per text and batch, so that a text that many documents share is rare after it."""
    for batch in batches:
        found: dict[tuple, tuple] = {}
        for digest, first, live in _changes(batch):
            known = found.get((digest, live > 0))
            found[digest, live > 0] = (digest, min(first, known[1]), live + known[2]) if known else (digest, first, live)
        yield _batch(found.values(), batch.schema)


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys left after all changes, of which additions come first."""
    known, schema = CuckooFilter(), None
    for batch in batches:
        schema = batch.schema
        for digest, first, live in _changes(batch):
            if live > 0:
                known.insert(digest, first, live)
            else:
                known.delete(digest, -live)
    if schema:
        yield from slices([_batch(known.keys(), schema)], ROWS)


def text_digests(docs: DataFrame) -> DataFrame:
    """``first_id``, ``first_row``, ``digest`` and ``live`` = 1 for each document.

    The digest is the SHA-256 of the text with each run of white space as one space; null counts as empty.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), f"{WHITE_SPACE_CLASS}+", " ")
    return docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), F.col("doc_id").alias("first_id"),
                       F.monotonically_increasing_id().alias("first_row"), F.lit(1).cast("long").alias("live"))


def update_index(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """The index after adding and then removing documents, given by :func:`text_digests`; ``added`` may hold an index.

    A text keeps the name of its first document for as long as any document has it.
    """
    changes = added if removed is None else added.unionByName(removed.withColumn("live", -F.col("live")))
    tasks = max(changes.count() // KEYS_PER_TASK + 1, int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    combined = changes.mapInArrow(_combine, changes.schema).repartition(tasks, "digest")
    return combined.sortWithinPartitions(F.desc("live")).mapInArrow(_index, changes.schema)


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs`` (``doc_id``, ``text``).

    Of rows with equal texts, apart from the kind and length of white space, the one with the smallest
    ``doc_id`` is kept, and only one of them if it is there several times.  Null ids come last.  Null texts are empty ones,
    and equal to each other.
    """
    digests = saved(text_digests(docs), "text-digests")
    index = saved(update_index(digests), "text-index")
    shared = index.filter("live > 1").select("digest", F.struct("first_id", "first_row", "live").alias("text"))
    # Fewer than BIG_GROUPS texts can each have more than this part of all documents, so they can be broadcast.
    common = F.col("text.live") > digests.count() / BIG_GROUPS
    big = F.broadcast(shared.filter(common))
    rest = digests.join(big, "digest", "left_anti").join(shared.filter(~common), "digest", "left")
    first = F.coalesce("text", F.struct("first_id", "first_row", "live"))
    return digests.join(big, "digest").unionByName(rest).select(
        F.col("first_id").alias("doc_id"), first["first_id"].alias("keep_id"), first["live"].alias("group_size"),
        (first["first_row"] == F.col("first_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
