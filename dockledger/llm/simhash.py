"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on most of their parts, so candidates share a bucket: a
choice of two parts and their bits.  Within a bucket the fingerprints are stored vertically, one
integer per bit position with a lane for each fingerprint.  One pass over these bit planes counts the
differing bits of all lanes at once, and ends as soon as no lane is within the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockledger.config import saved
from dockledger.llm.batches import slices
from dockledger.llm.columns import without_ids
from dockledger.llm.components import component_roots

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
CHUNK = 4096

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in more than half of the shingles' hashes; 0 without words."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65_536):
        shingles = map(line.__getitem__, map(slice, starts[at:at + 65_536], ends[at:at + 65_536]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a long) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"].cast(pa.binary())), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def bit_planes(prints: np.ndarray) -> list[int]:
    """64 integers; lane i of plane b is bit b of fingerprint i."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [int.from_bytes(row, "little") for row in np.packbits(bits.T, axis=1, bitorder="little")]


def lanes_within(planes: list[int], query: int, lanes: int, distance: int) -> int:
    """Those of ``lanes`` that differ from ``query`` in at most ``distance`` bits.

    The counters of all lanes are stored vertically too and start so high that one difference too
    many carries out of the top; such a lane is given up.
    """
    width = distance.bit_length()
    start = (1 << width) - 1 - distance
    counters = [lanes if start >> i & 1 else 0 for i in range(width)]
    for bit, plane in enumerate(planes):
        carry = lanes & (~plane if query >> bit & 1 else plane)
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lanes &= ~carry
        if not lanes:
            break
    return lanes


def linked_groups(prints: np.ndarray, distance: int) -> Iterator[list[int]]:
    """Groups of two or more indices that chains of close fingerprints connect.

    Each fingerprint is compared once with those not reached yet, so a dense group costs little.
    """
    planes, queries, unseen = bit_planes(prints), prints.tolist(), (1 << len(prints)) - 1
    while unseen:
        group = [unseen.bit_length() - 1]
        unseen ^= 1 << group[0]
        for member in group:  # grows meanwhile
            close = lanes_within(planes, queries[member], unseen, distance) if unseen else 0
            unseen ^= close
            while close:
                group.append(close.bit_length() - 1)
                close ^= 1 << group[-1]
        if len(group) > 1:
            yield group


def _buckets(prints: DataFrame, distance: int, chunk: int) -> DataFrame:
    """Rows (bucket, part, first_doc, fingerprint); two close fingerprints share a bucket and part at least once.

    64 bits in distance + 2 parts: at most ``distance`` parts differ, so two agree.  A bucket of more
    than ``chunk`` fingerprints is cut up, and each pair of its pieces becomes a part.
    """
    bounds = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(parts, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    rows = prints.select("first_doc", "fingerprint", F.explode(keys).alias("bucket"))
    crowded = saved(rows.groupBy("bucket").count().filter(F.col("count") > chunk)
                    .select("bucket", F.ceil(F.col("count") / chunk).alias("pieces")), "simhash-crowded")
    if crowded.isEmpty():
        return rows.withColumn("part", F.lit("0"))
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    cut = rows.join(crowded, "bucket", "left").select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("other"))
    return cut.select("first_doc", "fingerprint", "bucket", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("part"))


def find_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, chunk: int = CHUNK) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row of ``documents`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``distance`` bits; component_id is the
    smallest doc_id that links reach.  Null and blank texts have fingerprint 0 and are linked like any
    other.  Repeated rows get the same component.  A row without doc_id gets its group's id, which is
    null if no row of the same fingerprint has one.  Equal fingerprints are compared once only.
    """
    prints = saved(fingerprints(documents, shingle_words), "simhash-prints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-groups")
    id_type = documents.schema["doc_id"].dataType

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                arrow.append(batch.schema.field("first_doc").type)
                yield from zip(batch["key"].to_pylist(), batch["first_doc"].to_pylist(), batch["fingerprint"].to_pylist())

        arrow: list[pa.DataType] = []
        nodes, others = [], []
        for _, bucket in groupby(rows(), key=lambda r: r[0]):
            if len(members := list(bucket)) > 1:
                for group in linked_groups(np.array([m[2] for m in members], np.int64).view(np.uint64), distance):
                    ids = [members[i][1] for i in group]
                    root = min(ids)
                    nodes += [i for i in ids if i != root]
                    others += [root] * (len(nodes) - len(others))
            if len(nodes) >= 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(nodes, arrow[0]), pa.array(others, arrow[0])], ["node", "other"])
                nodes, others = [], []
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(nodes, arrow[0]), pa.array(others, arrow[0])], ["node", "other"])

    buckets = _buckets(groups.filter("first_doc is not null"), distance, chunk)
    together = (buckets.select(F.xxhash64("bucket", "part").alias("key"), "first_doc", "fingerprint")
                .repartition("key").sortWithinPartitions("key"))
    schema = T.StructType([T.StructField("node", id_type), T.StructField("other", id_type)])
    roots = component_roots(together.mapInArrow(links, schema))
    named = saved(groups.join(roots, groups["first_doc"] == roots["node"], "left")
                  .select("fingerprint", F.coalesce("root", "first_doc").alias("component_id")), "simhash-components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, **find) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; see ``find_near_duplicates``.

    Rows that share the kept doc_id all stay, and so do rows without doc_id, which can't be told apart.
    """
    return without_ids(documents, find_near_duplicates(documents, **find).filter("doc_id != component_id").select("doc_id"))
