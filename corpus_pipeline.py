"""From raw documents to training tokens: four stages over one corpus.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
it kept. The filters return the columns of `documents`; the last stage returns
each remaining document's tokens in digest form. Rows that a filter does not
name are kept, so documents with a null id or text pass through. Rows are told
apart by id and text together, as ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.decontamination import find_contamination
from velocam.llm.jaccard_join import link_similar
from velocam.llm.merge_replay import round_trip
from velocam.llm.queries import TOXIC_FROM, learn_toxicity, tokenizer_file
from velocam.llm.tables import stored
from velocam.llm.toxicity import score_toxicity
from velocam.session import read_table


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _named(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` for operators that name rows by id, with a hash of both
    as the id. Rows with the same one are alike, so what holds for one holds for
    all, and no copy of the texts is needed to number them."""
    return docs.select(_row().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the `dropped` ones (row hashes in `doc_id`). These are
    written first: Spark then knows how few they are and shuffles no texts."""
    rows = stored(dropped.select(F.col("doc_id").alias("row")).distinct(), "dropped-rows")
    return docs.join(rows, _row() == rows["row"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, score_toxicity(_named(docs), model).where(f"score >= {TOXIC_FROM}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group whose five-word shingle
    sets reach a Jaccard similarity of 0.8. Of rows that repeat id and text, one
    stays."""
    groups = stored(link_similar(_named(docs), words=5, percent=80).withColumnRenamed("doc_id", "row"), "near-copies")
    ids = docs.select(_row().alias("row"), "doc_id").distinct().join(groups.select("row", "component_id").distinct(), "row")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    kept = _without(docs, ids.join(first.select("first.row"), "row", "left_anti").select(F.col("row").alias("doc_id")))

    repeated = groups.where("n_shingles > 0").groupBy("row").agg(F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated.select("row"), "repeated-rows")
    again = kept.join(repeated, _row() == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, _row() == repeated["row"], "left_anti").unionByName(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return _without(docs, find_contamination(_named(docs), read_table(spark, tables_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every remaining document, and check that the ids decode."""
    return round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each one's result is written and read
    again, so a later failure does not repeat an earlier stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
