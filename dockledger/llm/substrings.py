"""Removing long byte strings that occur earlier in the corpus.

A string of 100 bytes is compared as the start of a suffix.  Each has an anchor, the part of it with
the smallest hash, so equal strings have equal anchors in equal places.  Neighbouring strings with the
same anchor form a run.  Suffixes are thus kept only for runs, about one in twenty-five, and lead with their
anchor.  Spark samples splitters, deals the suffixes out by ranges of their leading key and sorts each
range by one key after the other.  Equal runs become neighbours, and all but the first are repeats.
Runs that share only their anchor may still have strings in common.  These strings are compared one by
one in the same way.

Comparisons use hashes of at least 96 bits in all.  Rows are packed tightly, as they are most of what is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.config import saved
from dockledger.llm.batches import slices

MIN_BYTES = 100
PIECE_BYTES = 1 << 22
_SIZE_BITS = 23  # no run is longer than a piece
_PLACE = np.uint64((1 << 24) - 1)


class Hasher:
    """Hashes of any part of a text of up to ``size`` bytes, from sums over its prefixes."""

    def __init__(self, seed: int, size: int = PIECE_BYTES + 4096) -> None:
        pick = np.random.default_rng(seed)
        self.codes = pick.integers(0, 2**64, 256, np.uint64)
        factor = int(pick.integers(0, 2**62)) * 4 + 3
        self.powers, self.inverse = (self.grow(f, size) for f in (factor, pow(factor, -1, 2**64)))

    @staticmethod
    def grow(factor: int, size: int) -> np.ndarray:
        powers = np.ones(size + 1, np.uint64)
        powers[1:] = np.uint64(factor)
        return np.multiply.accumulate(powers)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=sums[1:])
        return sums

    def parts(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (sums[end] - sums[start]) * self.inverse[start]
        found ^= found >> np.uint64(31)
        found *= np.uint64(0x9E3779B97F4A7C15)  # spreads the high bits
        return found ^ found >> np.uint64(29)


def find_runs(data: np.ndarray, hasher: Hasher, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, anchor hash and content hash of each run of ``min_bytes`` long strings."""
    anchor_bytes = min_bytes // 2
    reach = min_bytes - anchor_bytes + 1
    sums = hasher.prefixes(data)
    places = np.arange(len(data) - anchor_bytes + 1)
    anchors = hasher.parts(sums, places, places + anchor_bytes)
    least, width = anchors & ~_PLACE | places.astype(np.uint64), 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    size = np.diff(np.append(start, len(least)))
    return start, size, anchors[(least[start] & _PLACE).astype(np.int64)], hasher.parts(sums, start, start + size + min_bytes - 1)


def _repeats(order: list[np.ndarray], same: list[np.ndarray]) -> np.ndarray:
    """Which rows equal another row of this batch that comes earlier by ``order``; a row given twice is not its own repeat."""
    by = np.lexsort([*order[::-1], *same[::-1]])
    alike = [np.all([column[by[1:]] == column[by[:-1]] for column in columns], axis=0) for columns in (same, order)]
    equal = alike[0] & ~alike[1]
    found = np.zeros(len(by), bool)
    found[by[1:]] = equal
    return found


def _ranks(ids: pa.Array) -> np.ndarray:
    """The order of ids of any type as integers."""
    return np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]


def _batch(kind: pa.DataType, ids: list, numbers: dict[str, list[np.ndarray]], same: list[str]) -> pa.RecordBatch | None:
    """A row for each entry, ``decided`` if an equal one comes earlier in the batch; ``run`` packs this with start and size.

    Decided rows need no more comparing.  Those that follow each other in a document become one row, with a
    random leading key, as they would crowd one range.
    """
    if not ids:
        return None
    columns = {k: np.concatenate(v).astype(np.int64, copy=False) if v[0].dtype != np.uint64 else np.concatenate(v).view(np.int64) for k, v in numbers.items()}
    owner = pa.array([i for i, _ in ids], kind).take(pa.array(np.repeat(np.arange(len(ids)), [n for _, n in ids])))
    decided = _repeats([_ranks(owner), columns["start"]], [columns[k] for k in same])
    spread = np.arange(len(decided), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    columns["lead"] = np.where(decided, columns["lead"] ^ spread.view(np.int64), columns["lead"])
    text_no = np.repeat(np.arange(len(ids)), [n for _, n in ids])
    follows = decided[1:] & decided[:-1] & (text_no[1:] == text_no[:-1]) & (columns["start"][1:] == (columns["start"] + columns["size"])[:-1])
    head = np.flatnonzero(np.concatenate([[True], ~follows]))
    size = np.add.reduceat(columns["size"], head)
    owner, decided, columns = owner.take(pa.array(head)), decided[head], {k: v[head] for k, v in columns.items()} | {"size": size}
    run = columns["start"] << _SIZE_BITS + 1 | columns["size"] << 1 | decided
    return pa.RecordBatch.from_pydict({"doc_id": owner, "run": run, "lead": columns["lead"], "content": columns["content"]})


def _pieces(text: bytes, min_bytes: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text in which each string of ``min_bytes`` starts once."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - min_bytes + 1, PIECE_BYTES):
        yield at, data[at:at + PIECE_BYTES + min_bytes - 1]


def find_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """doc_id and spans: where strings of ``min_bytes`` start that also start earlier, as start and number of starts.

    Earlier means in a smaller doc_id, or in the same document before.  Documents without repeats have no row.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).filter((F.octet_length("text") >= min_bytes) & F.col("doc_id").isNotNull())
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(1)
        for batch in slices(batches):
            ids, numbers = [], {"start": [], "size": [], "lead": [], "content": []}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                for at, data in _pieces(text.as_py(), min_bytes):
                    start, size, lead, content = find_runs(data, hasher, min_bytes)
                    ids.append((doc_id, len(start)))
                    for name, column in zip(numbers, (start + at, size, lead, content >> np.uint64(16))):
                        numbers[name].append(column)
            if found := _batch(batch.schema.field("doc_id").type, ids, numbers, ["lead", "content"]):
                yield found

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = Hasher(2), Hasher(3)
        for batch in slices(batches):
            ids, numbers = [], {"start": [], "size": [], "lead": [], "content": []}
            for doc_id, text, unclear in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["unclear"].to_pylist()):
                begin, size = np.array([(u["start"], u["size"]) for u in unclear], np.int64).T
                starts = np.unique(np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum()))
                for at, data in _pieces(text.as_py(), min_bytes):
                    here = starts[(starts >= at) & (starts < at + PIECE_BYTES)] - at
                    if len(here):
                        ids.append((doc_id, len(here)))
                        numbers["start"].append(here + at)
                        numbers["size"].append(np.ones(len(here), np.int64))
                        numbers["lead"].append(first.parts(first.prefixes(data), here, here + min_bytes))
                        numbers["content"].append(second.parts(second.prefixes(data), here, here + min_bytes) >> np.uint64(32))
            if found := _batch(batch.schema.field("doc_id").type, ids, numbers, ["lead", "content"]):
                yield found

    def compared(suffixes: DataFrame) -> DataFrame:
        """Range-partition by the leading key, sort each range, and compare neighbours."""
        neighbours = Window.partitionBy("lead").orderBy("content", "doc_id", "start")
        def before(name: str) -> Column:
            return F.lag(name).over(neighbours).eqNullSafe(F.col(name))

        run = F.col("run")
        dealt = suffixes.repartitionByRange("lead").select("doc_id", "lead", "content", F.shiftright(run, _SIZE_BITS + 1).alias("start"),
                                                           F.shiftright(run, 1).bitwiseAND(F.lit((1 << _SIZE_BITS) - 1)).alias("size"), (run % 2 == 1).alias("decided"))
        return dealt.withColumn("repeated", F.col("decided") | before("content") & ~(before("doc_id") & before("start")))

    anchor = Window.partitionBy("lead")
    seen = compared(texts.mapInArrow(runs, f"doc_id {id_type}, run long, lead long, content long"))
    marked = (seen.withColumn("unclear", ~F.col("repeated") & (F.min("content").over(anchor) != F.max("content").over(anchor)))
              .filter("repeated or unclear").select("doc_id", "unclear", F.struct("start", "size").alias("run")))
    whole = saved(marked.groupBy("doc_id").agg(F.collect_list(F.when(~F.col("unclear"), F.col("run"))).alias("spans"),
                                               F.collect_list(F.when(F.col("unclear"), F.col("run"))).alias("unclear")), "repeated-runs")
    open_texts = texts.join(whole.filter(F.size("unclear") > 0).select("doc_id", "unclear"), "doc_id").select("doc_id", "text", "unclear")
    single = (compared(open_texts.mapInArrow(strings, f"doc_id {id_type}, run long, lead long, content long")).filter("repeated")
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans")))
    return saved(whole.select("doc_id", "spans").union(single).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeated-strings")


def remove_spans(text: bytes, spans: list[dict], min_bytes: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The rest of the text, and the maximal removed runs of bytes as (start, end)."""
    edges = np.zeros(len(text) + 1, np.int32)
    begin, size = np.array([(s["start"], s["size"]) for s in spans], np.int64).reshape(-1, 2).T
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + size + min_bytes - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), list(zip(turns[::2].tolist(), turns[1::2].tolist()))


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """doc_id, n_bytes, removed (spans as start and end), kept (the remaining bytes) and kept_sha256 of every row.

    Every byte inside a string of ``min_bytes`` that also starts earlier goes, judged on the texts as they came.
    What is left may end inside a character, so it is returned as bytes.  Null texts count as empty and
    texts shorter than ``min_bytes`` stay whole.  Rows without doc_id are not compared and stay whole.  A
    document given twice is no repeat of itself, and both rows lose the same spans.
    """
    spans = find_repeats(documents, min_bytes)
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, found in zip(batch["text"].cast(pa.binary()), batch["spans"].to_pylist()):
                data = text.as_py() or b""
                own = [s for s in found or [] if s["start"] + s["size"] + min_bytes - 1 <= len(data)]
                kept, removed = remove_spans(data, own, min_bytes) if own else (data, [])
                rows.append((len(data), [{"start": a, "end": b} for a, b in removed], kept, sha256(kept).hexdigest()))
            n_bytes, removed, kept, digest = zip(*rows) if rows else ((), (), (), ())
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary()), pa.array(digest, pa.string())],
                                             ["doc_id", "n_bytes", "removed", "kept", "kept_sha256"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary, kept_sha256 string")
