"""Table sources and stored tables.

Inputs are Parquet tables read by name from a folder. Stored tables (the calls
table and the ingestion log) are kept as numbered Parquet snapshots, so an
upsert that reads the current table writes the next one beside it: a failed
write leaves the previous snapshot current and readable, and readers never see
a partial write, because a snapshot counts only once Spark's job commit has
written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.schema import CALL_LOG_SCHEMA
from callsift.session import FileSystem

INPUT_PARTITIONS = "spark.callsift.input.partitions"
_PREFIX = "v"
_WIDTH = 8
#: Tidying joins a snapshot's files into files of about this size.
FILE_BYTES = 256 << 20
_JOINED = "_joined"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; ``columns`` prunes the scan."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def spread(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Deal a scan over the number of partitions in the setting ``spark.callsift.input.partitions``, if it is set.

    Raw records go through heavy per-row parsing before their first shuffle. Set
    it where inputs are single files that Parquet can't split (one row group);
    leave it unset for tables of many files, which have enough splits.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    if partitions:
        # Hash partitioning is deterministic under retries and needs no sort before the
        # exchange; ``by`` names a unique key when there is one, else every column is hashed.
        return df.repartition(int(partitions), *[F.col(c) for c in (by or df.columns)])
    return df


def read_call_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw call records with their arrival order and landing metadata."""
    return spread(spark.read.schema(CALL_LOG_SCHEMA).parquet(f"{folder.rstrip('/')}/call_logs.parquet"), by=["_seq"])


class VersionedTable:
    """A table stored as numbered Parquet snapshots ``v00000001``, ``v00000002``, ... under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fs = FileSystem(spark, self.root)
        self._written: set[int] = set()

    def _dir(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:0{_WIDTH}d}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in self.fs.list_names(self.root):
            if name.startswith(_PREFIX) and name[1:].isdigit() and self.fs.exists(f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self.versions())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """The current (or a given) snapshot; fails if the table does not exist."""
        version = version if version is not None else self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.root} does not exist")
        return self.spark.read.schema(self.schema).parquet(self._dir(version))

    def read_or(self, initial: DataFrame | None) -> DataFrame:
        """The current snapshot, or ``initial`` (empty if None) while there is none."""
        if self.exists():
            return self.read()
        if initial is None:
            return self.spark.createDataFrame([], self.schema)
        return initial.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def create_if_absent(self, initial: DataFrame | None = None) -> None:
        """Create the table, empty or with ``initial`` rows, unless it already exists."""
        if self.exists():
            return
        df = initial if initial is not None else self.spark.createDataFrame([], self.schema)
        self.commit(df)

    def _all_numbers(self) -> list[int]:
        names = self.fs.list_names(self.root)
        return [int(n[1:]) for n in names if n.startswith(_PREFIX) and n[1:].isdigit()]

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot; returns its version.

        A snapshot left unfinished by a failed write keeps its number and is
        never read; the next commit takes a new number.
        """
        version = max(self._all_numbers() or [0]) + 1
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        df.select(*cols).write.mode("errorifexists").parquet(self._dir(version), compression="zstd")
        self._written.add(version)
        return version

    def is_committed(self, version: int) -> bool:
        return self.fs.exists(f"{self._dir(version)}/_SUCCESS")

    def latest_before(self, version: int) -> int:
        """The newest committed version older than ``version``."""
        return max(v for v in self.versions() if v < version)

    def commit_as(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as snapshot ``version`` unless that version is already committed.

        Returns False when it was (a replayed write). Used by jobs that number
        snapshots by their own progress, such as a stream's batch id.
        """
        path = self._dir(version)
        if self.is_committed(version):
            return False
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        df.select(*cols).write.mode("overwrite").parquet(path)
        self._written.add(version)
        return True

    def _join_files(self, version: int) -> int | None:
        """Write a snapshot again in fewer files, as a new one; None if it has no small files to join."""
        path = self._dir(version)
        files = sum(name.startswith("part-") for name in self.fs.list_names(path))
        wanted = max(1, -(-self.fs.size(path) // FILE_BYTES))
        if files <= wanted or self.fs.exists(f"{path}/{_JOINED}"):
            return None
        joined = self.commit(self.read(version).coalesce(wanted))
        self.fs.write_text(f"{self._dir(joined)}/{_JOINED}", "")
        return joined

    def tidy(self, keep: int = 0) -> int:
        """Join the current snapshot's small files and remove outdated snapshots; returns how many were removed.

        The current state and ``keep`` earlier ones stay readable. The joined files
        are a new snapshot, written before anything is removed, so the table can be
        read at every point. Only snapshots that this object wrote are removed;
        readers of those must have ended.
        """
        if keep < 0:
            raise ValueError("the number of earlier states to keep can't be negative")
        versions = self.versions()
        if not versions:
            return 0
        joined = self._join_files(versions[-1])
        kept = versions[-1 - keep :] if joined is None else versions[-1 - keep : -1]
        outdated = [v for v in versions if v in self._written and v not in kept]
        for version in outdated:
            self.fs.delete(self._dir(version))
            self._written.discard(version)
        return len(outdated)

