"""The pipeline's stages keep documents' columns, whatever those are called, and its last stage decodes to the mix."""

import random

import pytest

import corpus_pipeline
from metricwatch.llm import byte_repeats, mixing
from tests.llm.rows import documents

CLASHING = ["copies", "copy", "mix_copy", "mix_copies", "mix_id", "kept", "kept_id", "kept_text", "others", "document", "places"]


@pytest.mark.parametrize("stage", [byte_repeats.cut_repeats, mixing.mixed_documents])
def test_stages_keep_clashing_columns(spark, stage):
    docs = documents(spark).selectExpr("*", *(f"concat('{name} ', doc_id) AS {name}" for name in CLASHING))
    kept = stage(docs)
    assert kept.schema.names == docs.schema.names
    rows = kept.collect()
    assert rows and all(row[name] == f"{name} {row.doc_id}" for row in rows for name in CLASHING)


def test_pipeline_runs_over_small_tables(spark, scratch):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(40)} | {50: None, 51: ""}
    texts[41] = texts[3]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    # Made up for the test: no document is marked as toxic.
    spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    made = corpus_pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in made} <= set(range(40)) and len(made) >= 20
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "repeated_passages", "source_mix", "tokens"]
