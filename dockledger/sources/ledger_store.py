"""The stored ledger: Parquet folders and a list of the batches that are finished.

An append writes its rows to a new folder and then puts its batch on the list, in one step.  Appending a batch
again replaces only that batch.  Appends never touch earlier files, and compaction copies many small batches into few files,
where each can still be replaced.  A read-only table of earlier rows (for example a ledger kept elsewhere) can stand in
as the store's first batches.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.config import file_system
from dockledger.schemas import LEDGER, LEDGER_COLUMNS
from dockledger.sources.batch_list import Batch, BatchList

FILE_BYTES = 256 << 20
FILE_ROWS = 2_000_000  # one task sorts a file's rows, which take far more memory than the compressed file


def write_batches(rows: DataFrame, path: str) -> None:
    """Write ledger rows that carry their ``batch_id``, each batch to a folder ``batch=<id>`` of its own under ``path``."""
    rows = rows.select(*LEDGER_COLUMNS, F.col("batch_id").alias("batch"))
    rows.hint("rebalance", "batch").write.partitionBy("batch").parquet(path)


class LedgerStore:
    """A ledger folder, optionally on top of earlier rows."""

    def __init__(self, spark: SparkSession, root: str, earlier: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.earlier = earlier
        self.batches = BatchList(spark, self.root)

    def init(self) -> "LedgerStore":
        """Create the empty ledger if absent; an existing one is left alone."""
        if not self.batches.last_change():
            self.batches.change(lambda known: {})
        return self

    # ---- reading ----

    def _rows(self, known: dict[int, Batch], wanted: set[int]) -> DataFrame:
        """The rows of the ``wanted`` batches; ``known`` are all."""
        single = [known[b].folder for b in sorted(wanted) if known[b].rows and not known[b].shared]
        parts = [self._folder(*single)] if single else []
        for folder in sorted({known[b].folder for b in wanted if known[b].rows and known[b].shared}):
            # A shared folder may hold older rows of batches that were replaced since.
            inside = groupby(sorted(known), lambda b: b in wanted and known[b].folder == folder)
            runs = [list(ids) for live, ids in inside if live]
            parts.append(self._folder(folder).where(reduce(lambda a, b: a | b, (F.col("batch_id").between(r[0], r[-1]) for r in runs))))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], LEDGER)

    def _folder(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(*[f"{self.root}/{f}" for f in folders])

    def stored(self) -> DataFrame:
        """Rows written to this folder, with the declared schema."""
        known = self.batches.read()
        return self._rows(known, set(known))

    def scan(self) -> DataFrame:
        """The whole ledger: earlier rows and every stored batch, nothing inferred or dropped."""
        df = self.stored()
        if self.earlier is not None:
            df = self.earlier.select(*LEDGER_COLUMNS).unionByName(df)
        return df

    def batch(self, batch_id: int) -> DataFrame:
        known = self.batches.read()
        return self._rows(known, {batch_id} & set(known))

    def batch_ids(self) -> list[int]:
        """Ids of the finished batches in this folder (earlier rows not included)."""
        return sorted(self.batches.read())

    @cached_property
    def _earlier_tops(self) -> tuple[int, int]:
        """Largest batch id and work order number among the earlier rows, which do not change (0 if none)."""
        if self.earlier is None:
            return 0, 0
        return tuple(v or 0 for v in self.earlier.agg(F.max("batch_id"), F.max("wo_number")).first())

    def max_batch_id(self) -> int:
        return max([self.earlier_max_batch_id(), *self.batch_ids()])

    def earlier_max_batch_id(self) -> int:
        """Largest batch id among the earlier rows (0 if none)."""
        return self._earlier_tops[0]

    def max_wo_number(self, before_batch: int | None = None) -> int:
        """Largest wo_number over earlier rows and batches below ``before_batch`` (0 if none); reads no stored rows."""
        return self._top(self.batches.read(), before_batch)

    def _top(self, known: dict[int, Batch], before_batch: int | None) -> int:
        return max([self._earlier_tops[1], *(b.top for i, b in known.items() if before_batch is None or i < before_batch)])

    # ---- writing ----

    def _size(self, folder: str) -> int:
        path, fs = file_system(self.spark, f"{self.root}/{folder}")
        return fs.getContentSummary(path).getLength()

    def append(self, rows: DataFrame, batch_id: int, base: int | None = None, replace: bool = True) -> None:
        """Write ``rows`` as batch ``batch_id``, replacing only that batch if it was written before.

        A batch without rows is stored too, so a rerun that yields none leaves nothing of the earlier run.
        ``base`` is the largest earlier number that the rows' ids continue from.  If another job has moved it since, or has
        written a batch of this id that may not be replaced, the append fails and the ledger stays as it was.
        """
        folder = f"rows-{uuid.uuid4().hex}"
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*LEDGER_COLUMNS)
        rows.write.parquet(f"{self.root}/{folder}")
        n, top = self._folder(folder).agg(F.count(F.lit(1)), F.max("wo_number")).first()
        self._list(folder, batch_id, n, top or 0, base, replace)

    def append_files(self, path: str, batch_id: int, n: int, top: int, base: int | None = None, replace: bool = True) -> None:
        """Like ``append``, with rows that :func:`write_batches` has written for this batch: their folder moves into the ledger.

        ``n`` is the number of rows and ``top`` their largest work order number.
        """
        folder = f"rows-{uuid.uuid4().hex}"
        (source, fs), (root, _) = file_system(self.spark, path), file_system(self.spark, self.root)
        fs.mkdirs(root)
        if not fs.rename(source, file_system(self.spark, f"{self.root}/{folder}")[0]):
            raise RuntimeError(f"{path} cannot be moved into the ledger")
        self._list(folder, batch_id, n, top, base, replace)

    def _list(self, folder: str, batch_id: int, n: int, top: int, base: int | None, replace: bool) -> None:
        """Put a batch of ``n`` rows in ``folder`` on the list."""
        new = Batch(folder, False, n, self._size(folder), top)

        def add(known: dict[int, Batch]) -> dict[int, Batch]:
            if base is not None and self._top(known, batch_id) != base or not replace and batch_id in known:
                raise RuntimeError(f"another job has changed the ledger while batch {batch_id} was written; run it again")
            return {batch_id: new}

        self.batches.change(add)

    def load(self, rows: DataFrame) -> None:
        """Store rows that carry their ``batch_id``, each batch as an append of its own, all listed in one step."""
        folder = f"rows-{uuid.uuid4().hex}"
        write_batches(rows, f"{self.root}/{folder}")
        stored = self._folder(folder).groupBy("batch_id").agg(F.count(F.lit(1)), F.max("wo_number")).collect()
        sizes = {b: self._size(f"{folder}/batch={b}") for b, _, _ in stored}
        self.batches.change(lambda known: {b: Batch(f"{folder}/batch={b}", False, n, sizes[b], top or 0) for b, n, top in stored})

    def compact(self, file_bytes: int = FILE_BYTES, file_rows: int = FILE_ROWS) -> None:
        """Copy the batches of all folders smaller than ``file_bytes`` into files of about that size, or of ``file_rows`` rows if that is less.

        The bound on rows gives at most half as many files as batches.
        No row changes, and a batch that another job replaces meanwhile stays as that job wrote it.  The small files remain
        on disk for readers that have started; :meth:`unused_folders` names them.
        """
        known = self.batches.read()
        sizes: dict[str, int] = {}
        for b in known.values():
            sizes[b.folder] = sizes.get(b.folder, 0) + b.size
        small = {i for i, b in known.items() if b.rows and sizes[b.folder] < file_bytes}
        if len({known[i].folder for i in small}) < 2:
            return
        folder, order = f"rows-{uuid.uuid4().hex}", ("batch_id", "wo_number", "line_no")
        by_rows = min(sum(known[i].rows for i in small) // file_rows, len(small) // 2 - 1)
        files = max(sum(known[i].size for i in small) // file_bytes, by_rows) + 1
        rows = self._rows(known, small).repartitionByRange(files, *order).sortWithinPartitions(*order)
        rows.write.parquet(f"{self.root}/{folder}")
        share = self._size(folder) / sum(known[i].rows for i in small)
        moved = {i: Batch(folder, True, known[i].rows, int(share * known[i].rows), known[i].top) for i in small}
        self.batches.change(lambda now: {i: b for i, b in moved.items() if now[i] == known[i]})

    def unused_folders(self) -> list[str]:
        """Folders without rows of a finished batch: replaced, compacted or never finished.

        They can be removed when no job reads or writes the ledger.
        """
        used = {b.folder.split("/")[0] for b in self.batches.read().values()}
        path, fs = file_system(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return [f"{self.root}/{n}" for n in sorted(names) if n.startswith("rows-") and n not in used]
