"""The corpus pipeline from stage to stage on the small documents table."""

from __future__ import annotations

import corpus_pipeline
from depotline.llm.private_data import pattern_spans
from tests.conftest import data_dir


def test_each_stage_takes_effect(spark, tmp_path):
    for folder in ("sf0.001", "odd"):
        source = data_dir(folder)
        docs = spark.read.parquet(f"{source}/documents.parquet")
        columns, seen = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES:
            path = str(tmp_path / folder / name)
            stage(spark, docs, source).write.parquet(path)
            docs = spark.read.parquet(path)
            seen.append(docs.count())
            if name == "private data":
                assert not any(pattern_spans(r["text"]) for r in docs.select("text").collect())
            if name != "packing":
                assert docs.columns == columns
        assert seen[0] > seen[1] > seen[2] == seen[3] != seen[4]
        assert docs.agg({"length": "max"}).first()[0] <= 2048


def test_run_gives_the_last_stage(spark):
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).columns[-2:] == ["sequence_id", "offset"]
