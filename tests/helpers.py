"""Small builders for test inputs."""

from __future__ import annotations

import json

from callsift.schema import CALL_LOG_SCHEMA, RAW_FIELDS

# A well-formed call, made up for the tests (the phone number is not real); cases override single fields.
BASE = {
    "agent_id": "AGT_001", "customer_phone": "+919876543210", "start_time": "2026-07-01T10:00:00",
    "end_time": "2026-07-01T10:02:00", "call_outcome": "connected", "language": "Hindi",
    "disposition_code": "PTP", "amount_promised": 1200, "retry_flag": False,
}
ABSENT = object()


def raw_row(seq: int, call_id, **overrides) -> dict:
    """A raw record: text fields as given, the amount and flag as JSON text (absent stays null)."""
    rec = dict(BASE)
    rec["call_id"] = call_id
    rec.update(overrides)
    row = {"_seq": seq, "source_file": "landing/test/dialer-00_0000.json", "received_at": None}
    for f in RAW_FIELDS:
        v = rec.get(f, None)
        if f in ("amount_promised", "retry_flag"):
            row[f] = None if v is ABSENT else json.dumps(v)
        elif v is ABSENT or v is None:
            row[f] = None
        else:
            row[f] = v if isinstance(v, str) else json.dumps(v)
    return row


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in CALL_LOG_SCHEMA.fields) for r in rows], CALL_LOG_SCHEMA)


def shuffled_rows(df, columns: int = 1) -> int:
    """How many rows of at least so many columns Spark moves between tasks to compute a DataFrame."""
    df.collect()
    rows, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            if kind == "ShuffleExchangeExec" and node.output().size() >= columns:
                rows += node.metrics().apply("shuffleRecordsWritten").value()
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows
