"""File sinks: JSON records with explicit nulls and report CSV format."""

from __future__ import annotations

import glob
import math
import os
import random
import re
import struct

from helpers import raw_frame, raw_row

from pyspark.sql import functions as F

from callsift.operators import reports, validate
from callsift.sources import files


def test_json_round_trip_keeps_nulls_spaces_and_unicode(spark, work_dir):
    # Made-up records for the test, with odd values.
    rows = [raw_row(0, "A", agent_id=None, language="मराठी", customer_phone=" "),
            raw_row(1, "A", call_outcome='say "hi", ok\nnext', amount_promised="12")]
    rejected = validate.rejected_rows(validate.annotate(raw_frame(spark, rows)))
    files.write_json_records(rejected, work_dir)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{work_dir}/part-*"))
    assert "मराठी" in text and '"agent_id":null' in text
    back = files.read_json_records(spark, work_dir, rejected.schema)
    assert sorted(back.collect()) == sorted(rejected.collect())
    files.write_json_records(rejected.limit(1), work_dir)
    assert files.read_json_records(spark, work_dir, rejected.schema).count() == 1


def test_report_csv_format(spark, work_dir):
    df = spark.createDataFrame(
        [("a,b", 3, 2, 66.67), ('say "x"', 2, 1, 50.0), (None, 8, 3, 37.5), ("", 1, 0, 0.0)],
        "language string, total_calls long, connected_calls long, connect_rate_pct double")
    files.write_report_csv(df.orderBy("total_calls"), work_dir, "r.csv")
    raw = open(os.path.join(work_dir, "r.csv"), "rb").read().decode("utf-8")
    assert raw == ('language,total_calls,connected_calls,connect_rate_pct\r\n'
                   ',1,0,0.0\r\n"say ""x""",2,1,50.0\r\n"a,b",3,2,66.67\r\n,8,3,37.5\r\n')
    files.write_report_csv(df.limit(0), work_dir, "r.csv")
    assert open(os.path.join(work_dir, "r.csv"), "rb").read() == b"language,total_calls,connected_calls,connect_rate_pct\r\n"


def test_report_csv_reads_back_in_report_order(spark, small, work_dir):
    calls = spark.read.parquet(f"{small}/loaded_calls.parquet")
    report = reports.callback_rate_by_hour(calls)
    files.write_report_csv(report, work_dir, "hours.csv")
    lines = open(os.path.join(work_dir, "hours.csv"), encoding="utf-8", newline="").read().split("\r\n")
    assert lines[0] == "call_hour,total_calls,callback_calls,callback_rate_pct"
    assert [int(x.split(",")[0]) for x in lines[1:-1]] == [r.call_hour for r in report.collect()]


def test_doubles_are_written_in_full(spark):
    draw = random.Random(4)
    values = [0.0, -0.0, 1e-13, 0.1234567890123456, 1e7, 12345678.9, -1e22, 1.5e300, 5e-324, 100.0]
    values += [struct.unpack("d", draw.randbytes(8))[0] for _ in range(500)]
    values = [v for v in values if math.isfinite(v)]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(files.decimal_text(F.col("x"))).collect()]
    assert [float(t) for t in got] == values
    assert all(re.fullmatch(r"-?\d+\.\d+", t) for t in got)
    assert got[2] == "0.0000000000001" and got[4] == "10000000.0"
