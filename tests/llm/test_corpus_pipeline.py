"""The corpus pipeline stage by stage on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_the_columns(spark, work_dir):
    draw = random.Random(2)
    plain, rude = [f"word{i}" for i in range(300)], ["vilest", "rotten", "scumbag", "moronic"]
    text = lambda bad: " ".join(draw.choice(rude) if bad and draw.random() < 0.5 else draw.choice(plain) for _ in range(40))
    rows = [(i, text(i % 4 == 0), "en", "ab"[i % 2], 0) for i in range(200)]
    rows += [(200, rows[1][1], "en", "a", 0), (201, rows[1][1] + " more", "en", "b", 0), (202, None, None, None, None), (203, "", "en", "a", 0)]
    rows += [(204, text(False) + " mail me@example.org", "en", "a", 0)]  # made-up address
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{work_dir}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, work_dir)
        assert after.columns[: len(docs.columns)] == docs.columns
        after.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
    toxic = {i for i in range(0, 200, 4)}
    assert len(toxic & set(kept["toxicity"])) <= 5 and len(set(kept["toxicity"]) - toxic) >= 150
    assert len({1, 200, 201} & set(kept["near_duplicates"])) == 1 and len(kept["near_duplicates"]) >= len(kept["toxicity"]) - 3
    assert kept["personal_data"][204].text.endswith(" mail <email>") and set(kept["personal_data"]) == set(kept["near_duplicates"])
    assert set(kept["source_mixing"]) <= set(kept["personal_data"])
    assert all(len(r.piece_ids) > 0 for r in kept["sentencepiece"].values() if r.text)
