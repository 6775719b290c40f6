"""The whole pipeline, and odd columns, on small tables made up for the tests."""

import random

import corpus_pipeline
from velocam.llm import queries
from velocam.session import scratch_path

COLUMNS = "doc_id long, text string, label int, row_key string, score double"


def write_tables(spark):
    """Clean documents, near and exact copies, toxic ones and a quoted item."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    item = prose(40)
    kinds = {"clean": [prose(rng.choice([30, 80, 200])) for _ in range(300)]}
    kinds["toxic"] = [f"{prose(20)} {rng.choice(['zounder', 'wretchling'])} {prose(20)}" for _ in range(100)]
    kinds["copy"] = [t + " end" for t in kinds["clean"] if len(t.split()) == 200][:30] + kinds["clean"][:10]
    kinds["leak"] = [f"{prose(30)} {item} {prose(30)}" for _ in range(5)]
    rows = [(kind, text) for kind in kinds for text in kinds[kind]] + [("empty", None)]
    folder = scratch_path(spark, "test-pipeline")
    docs = [(i, text, 1, "mine", 0.5) for i, (_, text) in enumerate(rows)]
    labels = [(i, 1, int(kind == "toxic")) for i, (kind, _) in enumerate(rows) if i % 4]
    for name, table, schema in [("documents", docs, COLUMNS), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", [(1, item)], "item_id long, text string")]:
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, {i: kind for i, (kind, _) in enumerate(rows)}


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark):
    folder, kinds = write_tables(spark)
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    share = {kind: sum(i in kept for i in kinds if kinds[i] == kind) / sum(k == kind for k in kinds.values()) for kind in set(kinds.values())}
    assert share["clean"] >= 0.98 and share["empty"] == 1
    assert share["toxic"] <= 0.02 and share["copy"] == 0 and share["leak"] == 0


def test_filters_keep_columns_of_any_name(spark):
    folder, _ = write_tables(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("label", "row_key", "score").distinct().collect()} == {(1, "mine", 0.5)}
    assert queries.toxicity_scores(spark, folder).count() == docs.count()
