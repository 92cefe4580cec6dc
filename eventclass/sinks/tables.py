"""Incremental Parquet tables with idempotent writes. Writing an already committed label is a no-op."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from eventclass.operators.relational import max_row_per_key, create_local_df
from eventclass.runtime.storage import literal_path
from eventclass.sinks.commit_log import CommitLog, VersionFolder

# Compaction fan-in for append tables: the number of directories merged into one at each tier.
_MERGED_AT_ONCE = 16


def read_parquet_folders(
    spark: SparkSession, uris: Sequence[str], schema: str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not uris:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(literal_path, uris))


def _select_covering_folders(
    commit_log: CommitLog, compaction_log: CommitLog, start: int = 0
) -> list[VersionFolder]:
    """Return the fewest directories that cover all increments from index ``start`` onward."""
    folders = []
    commit_count = commit_log.count()
    tier_size = 1
    while tier_size * _MERGED_AT_ONCE <= commit_count - start:
        tier_size *= _MERGED_AT_ONCE
    while tier_size > 1:
        if start + tier_size <= commit_count and (
            compacted := compaction_log.find(f"merged-{start}-{start + tier_size}")
        ):
            folders.append(compacted)
            start += tier_size
        else:
            tier_size //= _MERGED_AT_ONCE
    return [*folders, *commit_log.folders(start)]


def read_append_table(spark: SparkSession, uri: str) -> DataFrame:
    """Read an ``AppendTable`` by URI, inferring its schema. Raises ``FileNotFoundError`` if it has no commits."""
    folders = _select_covering_folders(
        CommitLog(spark, uri), CommitLog(spark, uri, "merges")
    )
    if not folders:
        raise FileNotFoundError(f"Nothing has been committed to {uri}")
    return spark.read.parquet(*(literal_path(folder.uri) for folder in folders))


class _IncrementalTable:
    def __init__(self, spark: SparkSession, uri: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._log = CommitLog(spark, uri)

    def has(self, label: str) -> bool:
        """Return whether an increment with this label has been committed."""
        return self._log.find(label) is not None

    def _write(self, df: DataFrame, label: str) -> None:
        folder = self._log.new_folder(label)
        df.to(StructType.fromDDL(self._schema)).write.parquet(folder.uri)
        self._log.commit(folder)

    def _scan(self, folders: Sequence[VersionFolder]) -> DataFrame:
        return read_parquet_folders(
            self._spark, [folder.uri for folder in folders], self._schema
        )


class AppendTable(_IncrementalTable):
    """An append-only table.

    Tiered compaction merges increments as they accumulate, so the number of directories scanned per read and the
    number of times a row is rewritten both grow logarithmically with the number of increments.
    """

    def __init__(self, spark: SparkSession, uri: str, schema: str):
        super().__init__(spark, uri, schema)
        self._merges = CommitLog(spark, uri, "merges")

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows atomically."""
        if not self.has(label):
            self._merge_full_tiers()
            self._write(df, label)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._scan(_select_covering_folders(self._log, self._merges))

    def increment(self, label: str) -> DataFrame:
        """Return the rows appended under ``label``."""
        folder = self._log.find(label)
        return self._scan([folder] if folder else [])

    def increment_count(self) -> int:
        """Return the number of committed appends."""
        return self._log.count()

    def _merge_full_tiers(self) -> None:
        """Compact full tiers. This runs before each append, so an interrupted compaction is always retried."""
        commit_count = self._log.count()
        tier_size = _MERGED_AT_ONCE
        while commit_count and commit_count % tier_size == 0:
            label = f"merged-{commit_count - tier_size}-{commit_count}"
            if self._merges.find(label) is None:
                folder = self._merges.new_folder(label)
                self._scan(
                    _select_covering_folders(
                        self._log, self._merges, commit_count - tier_size
                    )
                ).write.parquet(folder.uri)
                self._merges.commit(folder)
            tier_size *= _MERGED_AT_ONCE


class KeyedTable(_IncrementalTable):
    """A merge-on-read table with one row per key.

    For each key, the row with the highest ``precedence`` values is kept, with ties going to the latest write. An
    upsert writes only its own rows, and reads deduplicate by key. Every ``compact_every`` upserts, the table is
    compacted into a full snapshot, so a read never scans more than that many increments.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = 32,
    ):
        super().__init__(spark, uri, f"{schema}, revision int")
        self._keys = keys
        self._precedence = (*precedence, "revision")
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert rows atomically. Keys must be unique within ``df``."""
        if self.has(label):
            return
        revision = self._log.count()
        df = df.withColumn("revision", lit(revision))
        if revision and revision % self._compact_every == 0:
            existing_df = self._scan(self._current())
            df = self._resolve(df.select(existing_df.columns).union(existing_df))
        self._write(df, label)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current snapshot of the table, optionally filtered by ``predicate``.

        The predicate is pushed down to the scan, so if it matches a row it must match every row that supersedes it.
        """
        folders = self._current()
        df = (
            self._scan(folders)
            if predicate is None
            else self._scan(folders).filter(predicate)
        )
        return (self._resolve(df) if len(folders) > 1 else df).drop("revision")

    def _current(self) -> Sequence[VersionFolder]:
        """Return the directories of the latest full snapshot and all later increments."""
        return self._log.folders(
            max(self._log.count() - 1, 0) // self._compact_every * self._compact_every
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(df, self._keys, self._precedence)
