"""Exact nearest vectors by inner product, with a bit-sliced index.

Vector components become integers.  A block of vectors stores, for each component and binary digit,
one large integer with a bit per vector.  The scores of a whole block are then sums of such slices,
worked out with bitwise operations.  The best rows are picked from the scores' highest digit down;
rows that tie to the last digit are told apart by their ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 512


def slice_values(values: np.ndarray) -> tuple[int, list[list[int]]]:
    """The smallest value and, per column, the bit slices of the values' distance from it, lowest digit first."""
    low = int(values.min(initial=0))
    above = (values - low).T
    width = int(above.max(initial=0)).bit_length()
    return low, [[int.from_bytes(np.packbits((column >> b & 1).astype(bool), bitorder="little"), "little") for b in range(width)] for column in above]


def add_slices(columns: defaultdict[int, list[int]]) -> list[int]:
    """The digits, lowest first, of the sum of all slices; ``columns`` has them by the power of two they stand for."""
    total, power = [], 0
    while power <= max(columns, default=-1):
        addends = columns[power]
        while len(addends) > 1:
            a, b, c = addends.pop(), addends.pop(), addends.pop() if addends else 0
            differ = a ^ b
            addends.append(differ ^ c)
            columns[power + 1].append(a & b | differ & c)
        total.append(addends[0] if addends else 0)
        power += 1
    return total


def top_lanes(total: list[int], lanes: int, k: int) -> list[int]:
    """The ``k`` of ``lanes`` with the highest totals; of equal ones the lowest lanes."""
    sure, tied = 0, lanes
    for digit in reversed(total):
        high = sure | tied & digit
        if (n := high.bit_count()) > k:
            tied &= digit
        else:
            sure, tied = high, tied & ~digit if n < k else 0
    found = []
    for group, room in ((sure, k), (tied, k - sure.bit_count())):
        while group and room > 0:
            lowest = group & -group
            found.append(lowest.bit_length() - 1)
            group, room = group ^ lowest, room - 1
    return found


def search_block(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of the ``k`` best rows of a block for each query, the query's own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    low, slices = slice_values(values)
    every = (1 << len(ids)) - 1
    flipped = [[every ^ s for s in column] for column in slices]
    for query_id, query in zip(query_ids.tolist(), queries.tolist()):
        columns: defaultdict[int, list[int]] = defaultdict(list)
        for factor, straight, reverse in zip(query, slices, flipped):
            size = abs(factor)
            for shift in range(size.bit_length()):
                if size >> shift & 1:
                    for digit, part in enumerate(straight if factor > 0 else reverse):
                        columns[shift + digit].append(part)
        first, end = np.searchsorted(ids, [query_id, query_id + 1]).tolist()
        own = (1 << end) - (1 << first)
        for lane in top_lanes(add_slices(columns), every ^ own, k):
            yield query_id, int(ids[lane]), sum(a * b for a, b in zip(query, values[lane].tolist()))


def _blocks(vectors: DataFrame, name: str, rows: int) -> tuple[DataFrame, int]:
    """Blocks of about ``rows`` vectors of equal length, (size, NAME, ids, values); their number."""
    number = max(1, -(-vectors.count() // rows))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.table({"size": [key[0].as_py()], name: [key[1].as_py()], "ids": [table["vec_id"].to_numpy().astype(np.int64).tobytes()], "values": [values.tobytes()]})

    keyed = vectors.select(F.size("vector").cast("long").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(name), "vec_id", "vector")
    return keyed.groupBy("size", name).applyInArrow(pack, f"size long, {name} long, ids binary, values binary"), number


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE,
                    block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best rows for each query.

    Both tables have vec_id (integer) and embedding.  A component x counts as floor(scale * x), the score
    is the inner product, and ties go to the smaller vec_id.  A query's own vec_id is no candidate.
    Rows without vec_id, null vectors and those with null or non-finite components take no part; vectors
    of different lengths are not compared.  Rows that repeat a vec_id count once, with the smallest
    vector.  Every block of queries meets every block of vectors in a task of its own.
    """
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        return rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).groupBy("vec_id").agg(F.min(whole).alias("vector"))

    rows, n_rows = _blocks(usable(vectors), "row_block", block_rows)
    asked, n_asked = _blocks(usable(queries), "query_block", block_queries)
    number = {name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name) for name, n in (("row_block", n_rows), ("query_block", n_asked))}
    pairs = rows.select("*", number["query_block"]).join(
        asked.select("size", "query_block", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), number["row_block"]), ["size", "row_block", "query_block"])

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in ("size", "ids", "values", "query_ids", "query_values")}
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                found = search_block(ids, np.frombuffer(row["values"], np.int64).reshape(len(ids), row["size"]), query_ids,
                                     np.frombuffer(row["query_values"], np.int64).reshape(len(query_ids), row["size"]), k)
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
