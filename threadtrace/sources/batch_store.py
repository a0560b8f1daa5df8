"""An append-only store of tables that are committed together in numbered batches.

A batch writes ``<table>/batch=<n>`` for each table and then an empty marker ``_commits/<n>``.
Readers only see committed batches, so each batch is atomic across all tables. An interrupted batch
is retried under the same number, and its partial output is moved to ``_aside``.
Committed files are immutable: an upsert appends a newer row with the same key, so the cost of a
batch scales with its changes rather than the table size. Concurrent writers are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtrace.concurrency import run_concurrently
from threadtrace.sources.folders import (
    child,
    create_empty_file,
    create_folder,
    exists,
    replace_path,
    qualify_path,
    replacing,
)
from threadtrace.sources.tables import empty_df, write_table
from threadtrace.sources.workspace import scratch, create_temp_folder

BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class StoredTable:
    """A table definition for a batch store. If ``keys`` is set, batches upsert on those columns.

    ``order`` lists the sort columns, which should be the ones readers filter on.
    """

    name: str
    schema: StructType
    keys: Sequence[str] = ()
    order: Sequence[str] = ()

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by ``order`` so filters can use Parquet statistics for data skipping."""
        return df.orderBy(*self.order) if self.order else df


@dataclass(frozen=True)
class BatchStore:
    spark: SparkSession
    folder: str

    def next_batch(self) -> int:
        """Return the number of committed batches, using exponential search from batch 0."""
        bound = 1
        while self._is_marked(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1), True, key=lambda batch: not self._is_marked(batch)
        )

    def path(self, table: str, batch: int) -> str:
        return child(self.folder, table, f"batch={batch}")

    def holds(self, table: str) -> bool:
        """Return whether this folder is a batch store with a batch 0 partition for ``table``."""
        return self._is_marked("") and exists(self.spark, self.path(table, 0))

    def committed_paths(self, table: str) -> list[str]:
        return [self.path(table, batch) for batch in range(self.next_batch())]

    def stage(self, table: str, batch: int, df: DataFrame) -> DataFrame:
        """Write one table of an uncommitted batch, and read it back in the store's session."""
        with replacing(
            self.spark, self.path(table, batch), self._aside(table)
        ) as target:
            df.write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(self.path(table, batch))

    @contextmanager
    def new_batch(self, tables: Sequence[str]) -> Iterator[Callable[[str], str]]:
        """Yield a function that maps each of ``tables`` to a staging path, and commit on exit.

        Data can be written in any format. It stays outside the table folders until the block
        succeeds, and is deleted if the block fails.
        """
        batch = self.next_batch()
        with scratch(self.spark):
            staging_path = partial(
                child, create_temp_folder(self.spark, "_staging", within=self.folder)
            )
            yield staging_path
            create_folder(self.spark, self._marker(""))
            for table in tables:
                replace_path(
                    self.spark,
                    staging_path(table),
                    self.path(table, batch),
                    self._aside(table),
                )
            self.commit(batch)

    def commit(self, batch: int) -> None:
        create_empty_file(self.spark, self._marker(batch))

    def write(self, batch: int, tables: Mapping[str, DataFrame]) -> None:
        """Write the remaining tables of a batch and commit it."""
        write_tasks = [
            partial(self.stage, table, batch, df) for table, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        self.commit(batch)

    def read(self, table: StoredTable, where: Column | None = None) -> DataFrame:
        """Read the table as of the last committed batch.

        ``where`` is applied before deduplication, so if it matches one version of a row it must
        also match all later versions.
        """
        df = self.history(table) if where is None else self.history(table).filter(where)
        if table.keys:
            newest_first = Window.partitionBy(*table.keys).orderBy(F.desc("batch"))
            df = df.withColumn("age", F.row_number().over(newest_first)).filter(
                "age = 1"
            )
        return df.select(*table.schema.names)

    def batches(self, table: StoredTable, batch_numbers: Iterable[int]) -> DataFrame:
        """Read only the rows written by the given batches, including the ``batch`` column."""
        if not (paths := [self.path(table.name, batch) for batch in batch_numbers]):
            return empty_df(self.spark, table.schema).withColumn("batch", F.lit(0))
        reader = self.spark.read.schema(table.schema)
        return reader.option("basePath", child(self.folder, table.name)).parquet(*paths)

    def history(self, table: StoredTable) -> DataFrame:
        """Read committed rows with their ``batch``, skipping the deduplication shuffle.

        Unlike ``read``, this may return superseded rows.
        """
        end = self.next_batch()
        candidates = range(end - end % BATCHES_PER_SNAPSHOT, 0, -BATCHES_PER_SNAPSHOT)
        snapshots = (
            count for count in candidates if self._is_marked(f"{table.name}.{count}")
        )
        start = next(snapshots, 0) if table.keys else 0
        incremental_df = self.batches(table, range(start, end))
        if not start:
            return incremental_df
        snapshot_df = self.spark.read.schema(table.schema).parquet(
            self._snapshot_path(table, start)
        )
        return snapshot_df.withColumn("batch", F.lit(start - 1)).unionByName(
            incremental_df
        )

    def snapshot_if_due(self, table: StoredTable) -> None:
        """Periodically snapshot a keyed table so reads do not slow down as batches accumulate."""
        batch_count = self.next_batch()
        if table.keys and batch_count % BATCHES_PER_SNAPSHOT == 0:
            write_table(
                table.laid_out(self.read(table)),
                self._snapshot_path(table, batch_count),
            )
            create_empty_file(self.spark, self._marker(f"{table.name}.{batch_count}"))

    def _snapshot_path(self, table: StoredTable, batch_count: int) -> str:
        return child(self.folder, "_snapshots", table.name, str(batch_count))

    def _aside(self, table: str) -> str:
        return child(self.folder, "_aside", table)

    def _marker(self, name: int | str) -> str:
        return child(self.folder, "_commits", str(name))

    def _is_marked(self, name: int | str) -> bool:
        return exists(self.spark, self._marker(name))


def resolve_readable_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the committed batch paths if ``path`` is a batch store table, otherwise ``[path]``."""
    folder, _, table = qualify_path(spark, path).rpartition("/")
    store = BatchStore(spark, folder)
    return store.committed_paths(table) if store.holds(table) else [str(path)]
