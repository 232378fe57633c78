"""Finding benchmark passages in training documents with a positional inverted index.

The index is stored in segments: each holds the documents of about a quarter of a million words and, for
every term, the sorted positions at which it occurs.  A phrase is looked up segment by segment.  Its
terms' position lists, shifted by the terms' places in the phrase, are intersected from the rarest
term on, so a phrase costs little where one of its terms is rare or absent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockledger.config import saved
from dockledger.llm.columns import without_ids

WINDOW_WORDS = 13
SLOP_WORDS = 2
FREE_POSITIONS = 16  # after each document, more than moved words can bridge
SEGMENT_WORDS = 250_000
BLOCK_BYTES = 16_000_000

# Words are runs of digits, letters and all bytes of non-ASCII characters, A-Z in lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _segment(name: str, ids: list, texts: list[list[bytes]]) -> dict:
    """Position lists of some documents.  Free positions after each document keep phrases from crossing its end."""
    codes: defaultdict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    lengths = np.array([len(words) for words in texts], np.int64)
    terms = np.concatenate([np.fromiter(map(codes.__getitem__, words), np.int32, len(words)) for words in texts])
    positions = np.arange(len(terms), dtype=np.int32) + np.repeat(np.arange(len(texts), dtype=np.int32) * FREE_POSITIONS, lengths)
    ends = np.cumsum(np.bincount(terms, minlength=len(codes)))
    return {"segment": name, "doc_ids": ids, "lengths": lengths, "terms": b" ".join(codes), "ends": ends.astype(np.int32).tobytes(),
            "positions": positions[np.argsort(terms, kind="stable")].tobytes()}


def build_index(documents: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The stored index of all ``documents`` (doc_id, text), one row per segment.

    Null texts have no words but stay in the index.  An index can be searched for any number of benchmarks.
    """
    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("segment", T.StringType()), T.StructField("doc_ids", T.ArrayType(id_type)),
                           T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("terms", T.BinaryType()),
                           T.StructField("ends", T.BinaryType()), T.StructField("positions", T.BinaryType())])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, size, ids, texts = TaskContext.get().partitionId(), 0, 0, [], []

        def flush() -> pa.RecordBatch:
            row = _segment(f"{task}-{made}", ids, texts)
            arrays = {"doc_ids": pa.array([row["doc_ids"]], pa.list_(id_arrow)), "lengths": pa.array([row["lengths"]], pa.list_(pa.int64()))}
            return pa.RecordBatch.from_pydict({k: arrays.get(k, [v]) for k, v in row.items()})

        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                ids.append(doc_id)
                texts.append(split_words(text.as_py()))
                size += len(texts[-1])
                if size >= segment_words:
                    yield flush()
                    made, size, ids, texts = made + 1, 0, [], []
        if ids:
            yield flush()

    return saved(documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(index, schema), "positional-index")


def _occurrences(window: np.ndarray, lists: dict[int, np.ndarray], slop: int) -> np.ndarray:
    """Where ``window`` starts: every term is at most ``slop`` words from its place; the rarest term is in its place."""
    order = sorted(range(len(window)), key=lambda i: len(lists[window[i]]))
    starts = lists[window[order[0]]] - order[0]
    for i in order[1:]:
        if not len(starts):
            break
        there = lists[window[i]]
        at = np.searchsorted(there, starts + i - slop)
        starts = starts[(at < len(there)) & (there[np.minimum(at, len(there) - 1)] <= starts + i + slop)]
    return starts


def _search_segment(row: dict, items: list[tuple[str, list[bytes]]], window_words: int, slop: int) -> pa.RecordBatch:
    codes = {term: i for i, term in enumerate(row["terms"].split(b" "))} if row["terms"] else {}
    ends, positions = np.frombuffer(row["ends"], np.int32), np.frombuffer(row["positions"], np.int32)
    lengths = np.array(row["lengths"], np.int64)
    first = np.concatenate([[0], np.cumsum(lengths + FREE_POSITIONS)])  # position of each document's first word
    edges = np.zeros(first[-1] + 1, np.int32)
    exact, near = [set() for _ in lengths], [set() for _ in lengths]
    for item, words in items:
        local = np.array([codes.get(w, -1) for w in words])
        size = min(window_words, len(local))
        windows = np.lib.stride_tricks.sliding_window_view(local, size)
        for window in np.unique(windows[(windows >= 0).all(axis=1)], axis=0):
            lists = {t: positions[ends[t - 1] if t else 0:ends[t]] for t in window.tolist()}
            starts = _occurrences(window, lists, 0)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + size, -1)
            for found, at in ((exact, starts), (near, _occurrences(window, lists, slop) + slop if slop else starts)):
                for doc in np.unique(np.searchsorted(first, at, side="right") - 1).tolist():
                    found[doc].add(item)
    covered = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], covered]).astype(np.int8)))  # starts and ends in turn
    begin, end = turns[::2], turns[1::2]
    owner = np.searchsorted(first, begin, side="right") - 1
    hits: list[list] = [[] for _ in lengths]
    for doc, a, b in zip(owner.tolist(), (begin - first[owner]).tolist(), (end - first[owner]).tolist()):
        hits[doc].append({"start": a, "end": b})
    n = len(lengths)
    return pa.RecordBatch.from_pydict({
        "segment": [row["segment"]] * n, "place": pa.array(range(n), pa.int64()), "doc_id": row["doc_ids"], "n_words": lengths,
        "hits": pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "items": pa.array([sorted(x) for x in exact], pa.list_(pa.string())), "near_items": pa.array([sorted(x) for x in near], pa.list_(pa.string()))})


def search_index(index: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, slop: int = SLOP_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where the items of ``benchmark`` (item_id, text) occur in the indexed documents.

    An item occurs where ``window_words`` consecutive words of it do, or all its words if it has fewer.
    Returns one row per document: doc_id, n_words, hits (runs of words inside such occurrences, as
    start and end), items (their item_ids as strings, sorted) and near_items (items of which a window
    has every word at most ``slop`` words from its place).  Items without words or without an id never
    occur; rows with the same item_id are one item.  The benchmark is searched for in blocks of about
    ``block_bytes``, so that what a task holds of it is bounded.
    """
    if 2 * slop >= FREE_POSITIONS:
        raise ValueError(f"slop must be below {FREE_POSITIONS // 2}")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).dropna()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-n_bytes // block_bytes) or 1
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = (f"segment string, place long, doc_id {id_type}, n_words long, hits array<struct<start:long,end:long>>, "
              "items array<string>, near_items array<string>")

    def search(block: list[tuple[str, list[bytes]]]):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                id_arrow = batch.schema.field("doc_ids").type.value_type
                for i in range(batch.num_rows):
                    found = _search_segment(batch.slice(i, 1).to_pylist()[0], block, window_words, slop)
                    yield found.set_column(2, "doc_id", found["doc_id"].cast(id_arrow))
        return run

    found = None
    for b in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        block = [(r.item_id, words) for r in rows if (words := split_words(bytes(r.text)))]
        part = index.mapInArrow(search(block), schema)
        found = part if found is None else found.union(part)
    if blocks > 1:
        def merged(name: str):
            return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

        found = found.groupBy("segment", "place").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *map(merged, ("hits", "items", "near_items")))
    return found.drop("segment", "place")


def hit_words(hits):
    """Number of words in the union of sorted runs, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(hits, start, lambda s, h: F.struct(
        (s["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], s["upto"]))).alias("n"), F.greatest(s["upto"], h["end"]).alias("upto")), lambda s: s["n"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, words_per_hit: int = 20, **search) -> DataFrame:
    """``search_index`` over all ``documents``, with n_hit and contaminated: at least one word in ``words_per_hit`` is hit."""
    found = search_index(build_index(documents), benchmark, **search).withColumn("n_hit", hit_words(F.col("hits")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **find) -> DataFrame:
    """``documents`` without the contaminated ones; rows that share a doc_id go if one of them does."""
    return without_ids(documents, find_contamination(documents, benchmark, **find).filter("contaminated").select("doc_id"))
