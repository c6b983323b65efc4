"""Whole-pipeline jobs: one-run load, run-log load, JSON Lines validation and the per-file load.

The per-file load reproduces daily runs, where every landing file is validated,
cleaned and upserted on its own, in arrival order. Processing files one by
one would start one Spark job per file; instead all files are validated in one
pass, which writes them grouped into a few commits. The result is the same:

* validation and deduplication are scoped to the file (``scope=source_file``);
* across the commit's files the row of the latest file wins per call_id, which
  is what upserting the files one after another leaves in the table.

Each commit writes the calls table, then the ingestion log (one row per file),
then a progress table naming its files. A restart reads the progress tables,
skips the files already recorded and redoes an interrupted commit; the upsert
is idempotent and the per-file run times are fixed when the job first starts,
so a redone commit neither loses nor repeats rows. Records that the stopped run
has validated are loaded from what it wrote.

Each commit also keeps the rows that every file loaded. So files delivered by
mistake can be taken back out: their calls return to what the other files, or the
table before the first load, say of them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions import timestamps as ts
from callsift.operators import audit, clean as clean_ops, upsert as upsert_ops, validate
from callsift.operators.repeats import resolve_repeats, with_keys, without_keys
from callsift.plans import stages
from callsift.schema import CALLS_COLUMNS, INGESTION_LOG_COLUMNS, INGESTION_LOG_SCHEMA, KEY, ORDER
from callsift.session import FileSystem
from callsift.sources import files as sinks
from callsift.sources.jsonlines import parse_call_lines, read_json_records
from callsift.sources.tables import VersionedTable


def run_pipeline(raw: DataFrame, work_dir: str, initial_calls: DataFrame | None, initial_log: DataFrame | None,
                 run_timestamp: str, input_file: str, reports_too: bool = True, order: str = ORDER) -> dict[str, DataFrame]:
    """Validate, clean, load and (optionally) report in one job, with one run time for log and load."""
    v = stages.validate_stage(raw, f"{work_dir}/validate", run_timestamp, input_file, order=order)
    c = stages.clean_stage(v.valid, f"{work_dir}/clean", keys_unique=True)
    loaded = stages.load_stage(c.cleaned, v.run_log, f"{work_dir}/tables", initial_calls, initial_log)
    out = {
        "annotated": v.annotated, "run_log": v.run_log, "cleaned": c.cleaned, "cleaning_summary": c.summary,
        "calls": loaded.calls, "ingestion_log": loaded.ingestion_log, "load_summary": loaded.summary,
    }
    if reports_too:
        out["reports"] = stages.export_reports(loaded.calls, f"{work_dir}/reports")
    return out


def load_run_logs(run_logs: DataFrame, initial_log: DataFrame | None, tables_dir: str) -> DataFrame:
    """Upsert run-log records into the stored ingestion_log (created if absent); returns the new table."""
    table = VersionedTable(run_logs.sparkSession, f"{tables_dir}/ingestion_log", INGESTION_LOG_SCHEMA)
    table.commit(upsert_ops.upsert_run_log(table.read_or(initial_log), run_logs))
    return table.read()


ARRIVAL = "_arrival"


def line_arrival_order(lines: DataFrame) -> DataFrame:
    """Arrival order of export lines: file name, line number, then the copy number of a line delivered twice.

    Copies of a line are identical, so which copy counts as first does not
    change the result. The window groups only a line with its own copies.
    """
    w = Window.partitionBy("source_file", "line_no").orderBy("line")
    return lines.withColumn(ARRIVAL, F.struct("source_file", "line_no", F.row_number().over(w).alias("copy")))


def read_lines(lines: DataFrame) -> DataFrame:
    """JSON Lines exports as raw records with their place in the arrival order (``ARRIVAL``)."""
    return parse_call_lines(line_arrival_order(lines), keep=["source_file", "line_no", ARRIVAL])


class StopRequested(Exception):
    """Raised by a step callback to stop the per-file load (used to rehearse restarts)."""


class PerFileLoad:
    """Load raw records one landing file at a time, resumable after a stop at any point.

    ``work_dir`` holds the stored tables (``tables/calls``, ``tables/ingestion_log``)
    and the job's progress. ``initial_calls`` and ``initial_log`` seed the
    stored tables when they do not exist yet. ``on_step(step, commit_no)`` is
    called after each durable step: ``calls-written``, ``log-written`` and
    ``progress-written``.
    """

    def __init__(self, spark: SparkSession, work_dir: str, raw: DataFrame, initial_calls: DataFrame | None = None,
                 initial_log: DataFrame | None = None, commits: int = 4,
                 on_step: Callable[[str, int], None] | None = None, run_time: _dt.datetime | None = None):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.raw = raw
        self.initial_calls = initial_calls
        self.initial_log = initial_log
        self.commits = max(1, commits)
        self.on_step = on_step or (lambda step, n: None)
        self.run_time = run_time
        self.fs = FileSystem(spark, self.work_dir)
        self.calls, self.log = stages.open_tables(spark, f"{self.work_dir}/tables")
        self._validated: list[str] = []

    # -- durable job state -------------------------------------------------

    def _plan_path(self) -> str:
        return f"{self.work_dir}/progress/plan"

    def _done_path(self, commit_no: int) -> str:
        return f"{self.work_dir}/progress/done/commit={commit_no:06d}"

    def _plan(self) -> DataFrame:
        """(source_file, first_seq, commit_no, run_timestamp, input_file) of every file seen and not withdrawn.

        Files that aren't in the plan yet are added as a new part with the time of
        this run; a restart finds them there, with the same times and commits.
        """
        root, parts = self._plan_path(), self._complete(self._plan_path())
        files = self.raw.groupBy("source_file").agg(F.min("_seq").alias("first_seq"))
        first_commit = 0
        if parts:
            known = self.spark.read.parquet(*parts)
            files = files.join(self._standing(known).select("source_file"), "source_file", "left_anti")
            last_commit = known.agg(F.max("commit_no")).first()[0]  # null if no run found a file yet
            first_commit = 0 if last_commit is None else last_commit + 1
        if not parts or not files.isEmpty():
            probs = [i / self.commits for i in range(1, self.commits)]
            bounds = files.approxQuantile("first_seq", probs, 0.001) if probs else []
            bounds_col = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<bigint>")
            commit_no = first_commit + F.size(F.filter(bounds_col, lambda b: b <= F.col("first_seq")))
            start = F.lit((self.run_time or _dt.datetime.now()).isoformat()).try_cast("timestamp_ntz")
            # One microsecond for each file keeps the run times apart; this orders files, not records.
            place = F.row_number().over(Window.orderBy("first_seq", "source_file"))
            (files.withColumn("commit_no", commit_no.cast("int"))
             .withColumn("run_timestamp", ts.iso_text(F.timestamp_add("MICROSECOND", place, start)))
             .withColumn("input_file", F.regexp_extract("source_file", r"([^/]*)$", 1))
             .write.parquet(new := f"{root}/part-{len(parts):06d}-{uuid.uuid4().hex[:8]}"))
            parts.append(new)
        return self._standing(self.spark.read.parquet(*parts))

    def _complete(self, folder: str) -> list[str]:
        """The tables in a folder whose writing has ended."""
        return [f"{folder}/{n}" for n in self.fs.list_names(folder) if self.fs.exists(f"{folder}/{n}/_SUCCESS")]

    def _standing(self, rows: DataFrame) -> DataFrame:
        """Rows (source_file, commit_no, ...) of files that weren't withdrawn after that commit loaded them."""
        withdrawn = self._complete(f"{self.work_dir}/progress/withdrawn")
        if not withdrawn:
            return rows
        return rows.join(self.spark.read.parquet(*withdrawn).select("source_file", "commit_no"), ["source_file", "commit_no"], "left_anti").select(*rows.columns)

    def _commit_outputs(self, name: str) -> list[str]:
        """What every commit wrote under a name."""
        root = f"{self.work_dir}/commits"
        return [path for n in self.fs.list_names(root) if self.fs.exists(f"{(path := f'{root}/{n}/{name}')}/_SUCCESS")]

    # -- the job -----------------------------------------------------------

    def run(self) -> DataFrame:
        self._finish_withdrawals()
        # A commit is done with all its files or not at all.
        done = [int(path.rpartition("=")[2]) for path in self._complete(f"{self.work_dir}/progress/done")]
        todo = self._plan().where(~F.col("commit_no").isin(done))
        pending = sorted(r["commit_no"] for r in todo.select("commit_no").distinct().collect())
        if pending:
            validated = self._validate(todo, pending)
        for commit_no in pending:
            ours = F.col("commit_no") == commit_no
            files = todo.filter(ours)
            # Files withdrawn since their validation are no longer among those to load.
            annotated = self.spark.read.parquet(validated[commit_no]).filter(ours).join(files.select("source_file"), "source_file", "left_semi")
            self._load_commit(commit_no, files, annotated)
        return self.calls.read_or(self.initial_calls)

    def withdraw(self, start: str) -> DataFrame:
        """Take out all files whose path starts with ``start``, as if they had never arrived; returns the calls table.

        A call whose row came from such a file gets the row of the last other file
        that loaded it, else its row in ``initial_calls``, else it goes. The files'
        rows in the log and in ``quarantine()`` go too, and files of the same paths can
        be loaded again. The withdrawal is recorded first: if it stops part way,
        the next withdrawal or load finishes it.
        """
        self._finish_withdrawals()
        if plans := self._complete(self._plan_path()):
            files = self._standing(self.spark.read.parquet(*plans)).where(F.col("source_file").startswith(start))
            if not files.isEmpty():
                files.write.parquet(f"{self.work_dir}/progress/withdrawn/part-{uuid.uuid4().hex}")
                self.on_step("withdrawal-recorded", 0)
        self._finish_withdrawals()
        return self.calls.read_or(self.initial_calls)

    def _finish_withdrawals(self) -> None:
        for path in self._complete(f"{self.work_dir}/progress/withdrawn"):
            if self.fs.exists(f"{path}/_finished"):
                continue
            files = self.spark.read.parquet(path)
            if loads := self._commit_outputs("loaded_rows"):
                rows = self.spark.read.parquet(*loads)
                keys = rows.join(files.select("source_file", "commit_no"), ["source_file", "commit_no"], "left_semi").select(KEY)
                others = self._latest(with_keys(self._standing(rows), keys, [KEY]))
                restored = others
                if self.initial_calls is not None:
                    before = with_keys(self.initial_calls.select(*CALLS_COLUMNS), keys, [KEY]).join(others.select(KEY), KEY, "left_anti")
                    restored = others.unionByName(before.select(*CALLS_COLUMNS))
                kept = without_keys(self.calls.read_or(self.initial_calls).select(*CALLS_COLUMNS), keys, [KEY])
                self.calls.commit(kept.unionByName(restored))
            self.log.commit(self.log.read_or(self.initial_log).join(files.select("run_timestamp"), "run_timestamp", "left_anti"))
            self.fs.write_text(f"{path}/_finished", "")

    def quarantine(self) -> DataFrame | None:
        """The rejected records of all files that are loaded, with their reasons; None before the first load."""
        paths = self._commit_outputs("invalid_records")
        if not paths:
            return None
        schema = T.StructType([*self.raw.schema.fields, T.StructField("commit_no", T.IntegerType()),
                               T.StructField(validate.ERRORS, T.ArrayType(T.StringType()))])
        return self._standing(sinks.read_json_records(self.spark, paths, schema)).drop("commit_no")

    def tidy(self, keep: int = 0) -> DataFrame:
        """Tidy both stored tables, keeping so many earlier states, and remove this run's working data; returns the calls table."""
        self.calls.tidy(keep)
        self.log.tidy(keep)
        while self._validated:
            self.fs.delete(self._validated.pop())
        return self.calls.read_or(self.initial_calls)

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        """The row that the last file loaded for each call."""
        last = F.max_by(F.struct(*CALLS_COLUMNS), F.struct("commit_no", "first_seq"))
        return rows.groupBy(KEY).agg(last.alias("_row")).select("_row.*")

    def _validate(self, files: DataFrame, pending: list[int]) -> dict[int, str]:
        """Where the validated records of each pending commit are; those that no earlier run left are validated in one pass.

        Records stay in the order of their arrival, so a commit's scan skips most
        of the others' without the records having been sorted by commit.
        """
        found: dict[int, str] = {}
        for path in self._complete(f"{self.work_dir}/validated"):
            if self.fs.exists(f"{path}/_commits"):
                found |= {int(n): path for n in self.fs.read_text(f"{path}/_commits").split()}
        new = [n for n in pending if n not in found]
        if new:
            files = files.where(F.col("commit_no").isin(new)).select("source_file", "first_seq", "commit_no")
            path = f"{self.work_dir}/validated/run-{uuid.uuid4().hex[:8]}"
            validate.annotate(self.raw.join(files, "source_file", "inner"), scope=["source_file"]).write.parquet(path, compression="zstd")
            self.fs.write_text(f"{path}/_commits", " ".join(map(str, new)))
            self._validated.append(path)
            found |= dict.fromkeys(new, path)
        return found

    def _load_commit(self, commit_no: int, files: DataFrame, annotated: DataFrame) -> None:
        out = f"{self.work_dir}/commits/commit={commit_no:06d}"
        rejected = validate.rejected_rows(annotated).drop("first_seq")
        sinks.write_json_records(rejected, f"{out}/invalid_records", compression="gzip")
        audits = audit.run_audit_counts(annotated, by=["source_file"]).join(files, "source_file")
        sinks.write_json_records(audits, f"{out}/run_logs")
        audits = sinks.read_json_records(self.spark, f"{out}/run_logs", audits.schema)

        valid = validate.valid_rows(annotated)
        cleaned = clean_ops.clean(valid, scope=["source_file"], keep=["first_seq", "commit_no"], keys_unique=True)
        cleaned.write.mode("overwrite").parquet(f"{out}/loaded_rows", compression="zstd")
        loaded = self.spark.read.schema(cleaned.schema).parquet(f"{out}/loaded_rows")
        latest = resolve_repeats(loaded, [KEY], self._latest)
        self.calls.commit(upsert_ops.upsert(self.calls.read_or(self.initial_calls), latest, KEY, CALLS_COLUMNS, keys=loaded.select(KEY)))
        self.on_step("calls-written", commit_no)

        log_rows = audits.select(
            "run_timestamp", "input_file",
            F.col("total_records").alias("records_processed"), "valid_count",
            F.col("invalid_count").alias("rejected_count"),
        )
        self.log.commit(upsert_ops.upsert(self.log.read_or(self.initial_log), log_rows, "run_timestamp", INGESTION_LOG_COLUMNS))
        self.on_step("log-written", commit_no)

        files.select("source_file").write.mode("overwrite").parquet(self._done_path(commit_no))
        self.on_step("progress-written", commit_no)


def run_from_json_files(spark: SparkSession, landing: str, work_dir: str, initial_calls: DataFrame | None, initial_log: DataFrame | None,
                        run_timestamp: str, input_file: str) -> DataFrame:
    """Validation, cleaning and loading as separate runs that hand over only JSON files; returns the calls table.

    ``landing`` holds JSON array documents, read in the order of their paths.
    Each run can be started alone once the files of the one before are there.
    """
    stages.validate_stage(read_json_records(spark, landing), f"{work_dir}/validate", run_timestamp, input_file)
    stages.clean_stage(stages.read_valid_records(spark, f"{work_dir}/validate/valid_records"), f"{work_dir}/clean", keys_unique=True)
    return stages.load_stage(stages.read_clean_records(spark, f"{work_dir}/clean/clean_records"),
                             stages.read_run_log(spark, f"{work_dir}/validate/ingestion_log"),
                             f"{work_dir}/tables", initial_calls, initial_log).calls
