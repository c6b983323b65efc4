"""Session helpers: a configured session for jobs and tests, shared work folders, file-system access.

Jobs that write intermediate tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which every executor can reach.
File-system calls go through Hadoop's FileSystem API, so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "callsift",
                  checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as the session zone."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``).

    On a cluster the setting must be given. Only a local-mode session without
    it (a test or a laptop run) gets a fresh temporary folder of its own.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for intermediate tables")
        configured = tempfile.mkdtemp(prefix="callsift-")
        spark.conf.set(CHECKPOINT_CONF, configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Thin access to Hadoop's FileSystem for small control files and listings."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(p)))

    def size(self, p: str) -> int:
        """Bytes of a file, or of all files in a folder."""
        return int(self._fs.getContentSummary(self._path(p)).getLength())

    def write_text(self, p: str, text: str) -> None:
        """Write a small file: to a temporary name first, then renamed into place."""
        tmp = f"{p}.tmp-{uuid.uuid4().hex[:8]}"
        out = self._fs.create(self._path(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(self._path(tmp), self._path(p)):
            raise OSError(f"could not commit {p}")

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete(self, p: str) -> None:
        """Delete a path this library created in the same run."""
        self._fs.delete(self._path(p), True)
