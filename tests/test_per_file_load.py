"""The per-file load: equal to loading files one by one, and resumable after a stop at any step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callsift.operators import clean
from callsift.plans.pipeline import PerFileLoad, StopRequested


def _inputs(spark, folder):
    return (spark.read.parquet(f"{folder}/call_logs.parquet"), spark.read.parquet(f"{folder}/loaded_calls.parquet"),
            spark.read.parquet(f"{folder}/ingestion_log.parquet"))


def test_calls_of_one_file_are_not_compared(spark, small, work_dir, monkeypatch):
    raw, calls, log = _inputs(spark, small)
    compared, latest = [], PerFileLoad._latest

    def count_first(rows):
        compared.append(rows.count())
        return latest(rows)

    monkeypatch.setattr(PerFileLoad, "_latest", staticmethod(count_first))
    PerFileLoad(spark, work_dir, raw, calls, log, commits=1).run()
    loaded = spark.read.parquet(f"{work_dir}/commits/commit=000000/loaded_rows")
    repeated = loaded.groupBy("call_id").count().where("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert repeated <= compared[0] < loaded.count() / 4


@pytest.mark.parametrize("stop_at", ["calls-written", "log-written", "progress-written"])
def test_resume_after_stop_equals_uninterrupted(spark, small, work_dir, stop_at):
    raw, calls, log = _inputs(spark, small)

    def stop(step, commit_no):
        if step == stop_at and commit_no == 1:
            raise StopRequested(step)

    with pytest.raises(StopRequested):
        PerFileLoad(spark, f"{work_dir}/a", raw, calls, log, commits=3, on_step=stop).run()
    resumed = PerFileLoad(spark, f"{work_dir}/a", raw, calls, log, commits=3).run()
    straight = PerFileLoad(spark, f"{work_dir}/b", raw, calls, log, commits=3).run()
    assert resumed.exceptAll(straight).count() == 0 and straight.exceptAll(resumed).count() == 0

    from callsift.sources.tables import VersionedTable
    from callsift.schema import INGESTION_LOG_SCHEMA
    log_after = VersionedTable(spark, f"{work_dir}/a/tables/ingestion_log", INGESTION_LOG_SCHEMA).read()
    files = raw.select("source_file").distinct().count()
    assert log_after.count() == log.count() + files
    assert log_after.groupBy("run_timestamp").count().filter("count > 1").count() == 0


def test_a_first_run_without_files(spark, small, work_dir):
    raw, calls, log = _inputs(spark, small)
    assert PerFileLoad(spark, work_dir, raw.limit(0), calls, log).run().count() == calls.count()
    later = PerFileLoad(spark, work_dir, raw.where("_seq < 40"), calls, log, commits=1).run()
    want = PerFileLoad(spark, f"{work_dir}-straight", raw.where("_seq < 40"), calls, log, commits=1).run()
    assert later.exceptAll(want).count() == 0 and later.count() == want.count() > calls.count()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_withdrawn_files_leave_nothing_behind(spark, small, work_dir):
    raw, calls, log = _inputs(spark, small)
    # Small input: calls of the first files arrive again in files of a later day, with another agent.
    again = raw.where("_seq < 150").withColumns({"_seq": F.col("_seq") + 1_000_000, "agent_id": F.lit("AGT_777"),
                                                 "source_file": F.concat(F.lit("landing/late/"), "source_file")})
    raw = raw.where("_seq < 300").unionByName(again).unionByName(again.withColumns({
        "_seq": F.col("_seq") + 1_000_000, "agent_id": F.lit("AGT_888"), "source_file": F.concat(F.lit("landing/wrong/"), "source_file")})).checkpoint()
    wrong = F.col("source_file").startswith("landing/wrong/")
    # Stopped once the withdrawal is recorded: the next one finishes it.
    def stop(step, commit_no):
        if step == "withdrawal-recorded":
            raise StopRequested(step)

    job = PerFileLoad(spark, f"{work_dir}/a", raw, calls, log, commits=3, on_step=stop)
    loaded = job.run()
    rejected = job.quarantine()
    assert loaded.where("agent_id = 'AGT_888'").count() > 0 and rejected.where(wrong).count() > 0
    with pytest.raises(StopRequested):
        job.withdraw("landing/wrong/")
    want = PerFileLoad(spark, f"{work_dir}/b", raw.where(~wrong), calls, log, commits=2)
    expected = want.run()
    assert _same(job.withdraw("landing/wrong/"), expected)
    assert _same(job.withdraw("landing/none/"), expected)
    assert job.log.read().count() == want.log.read().count()
    assert _same(job.quarantine(), want.quarantine())
    # The same paths can be delivered again, corrected.
    fixed = raw.withColumn("agent_id", F.when(wrong, F.lit("AGT_999")).otherwise(F.col("agent_id")))
    straight = PerFileLoad(spark, f"{work_dir}/c", fixed, calls, log, commits=1).run()
    assert _same(PerFileLoad(spark, f"{work_dir}/a", fixed, calls, log, commits=1).run(), straight)


def test_tidying_keeps_the_wanted_states(spark, small, work_dir):
    raw, calls, log = _inputs(spark, small)
    job = PerFileLoad(spark, work_dir, raw.where("_seq < 400"), calls, log, commits=3)
    before = job.run().checkpoint()
    earlier_version = job.calls.versions()[-2]
    earlier = job.calls.read(earlier_version).checkpoint()
    job.calls.commit(before.repartition(5))  # an equal state in many small files
    assert _same(job.tidy(keep=2), before)
    versions = job.calls.versions()
    assert len(versions) == 3 and len(job.calls.read().inputFiles()) == 1
    assert _same(job.calls.read(earlier_version), earlier)
    job.tidy(keep=2)
    assert job.calls.versions() == versions
    more = PerFileLoad(spark, work_dir, raw.where("_seq < 500"), calls, log, commits=1).run()
    assert more.count() > before.count()
    job.tidy()
    assert _same(job.calls.read(), more)


def test_a_restart_loads_what_the_stopped_run_validated(spark, small, work_dir):
    raw, calls, log = _inputs(spark, small)
    raw = raw.where("_seq < 400")
    last = raw.orderBy(F.desc("_seq")).first()["source_file"]

    def stop(step, commit_no):
        raise StopRequested(step)

    with pytest.raises(StopRequested):
        PerFileLoad(spark, f"{work_dir}/a", raw, calls, log, commits=3, on_step=stop).run()
    # Before the restart, a file that isn't loaded yet is withdrawn.
    PerFileLoad(spark, f"{work_dir}/a", raw, calls, log).withdraw(last)
    others = raw.where(F.col("source_file") != last)
    job = PerFileLoad(spark, f"{work_dir}/a", others, calls, log)
    straight = PerFileLoad(spark, f"{work_dir}/b", others, calls, log, commits=1)
    assert _same(job.run(), straight.run())
    assert len(job.fs.list_names(f"{work_dir}/a/validated")) == 1
    # The withdrawn file arrives again, with new ones.
    more = spark.read.parquet(f"{small}/call_logs.parquet").where("_seq < 500")
    assert _same(PerFileLoad(spark, f"{work_dir}/a", more, calls, log).run(), PerFileLoad(spark, f"{work_dir}/c", more, calls, log).run())
