"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, tables_dir) and reads `<name>.parquet` tables there.
Tokenizer files come from the folder that TOKENIZER_DIR names, which must exist
on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.decontamination import find_contamination
from velocam.llm.embedding_codes import link_embeddings
from velocam.llm.filter_audit import audit_filters
from velocam.llm.jaccard_join import link_similar
from velocam.llm.kernel_quality import rate_quality
from velocam.llm.language_model import score_documents
from velocam.llm.licenses import license_digests, scan_licenses
from velocam.llm.merge_replay import round_trip
from velocam.llm.page_wrappers import extract_articles
from velocam.llm.ranked_search import search_documents
from velocam.llm.sharding import assign_shards, load_map, plan_slots, save_map, slot_sizes, with_slots
from velocam.llm.token_files import read_tokens, token_checksums, with_starts, write_token_files
from velocam.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from velocam.session import read_table, scratch_path

TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(parts: int) -> Column:
    """A document's fold: its id's checksum modulo `parts`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 3-word shingle sets of Jaccard similarity 0.9."""
    return link_similar(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, by a stored slot map."""
    placed = with_slots(read_table(spark, tables_dir, "documents"))
    history = scratch_path(spark, "slot-map")
    save_map(spark, plan_slots(slot_sizes(placed), n_shards=8), history)
    return assign_shards(placed, load_map(spark, history)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list each document's place in them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    files = read_tokens(spark, path)
    return with_starts(token_checksums(files), files).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents by a multilingual byte-level vocabulary and decode
    the ids again, with digests of both."""
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents outside the held-out third."""
    learnt = docs.select("doc_id", "text").where(id_remainder(3) != 1).join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    return fit_toxicity(learnt.select("doc_id", F.col("text").alias("body"), "label"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_toxicity(docs, learn_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label grouped by a cosine of at least 0.98."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length of every web page."""
    return extract_articles(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that quote a benchmark item, exactly or with small edits."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are or hold a known licence text or notice."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), license_digests(spark))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learnt outside the held-out fifth."""
    scored = score_documents(read_table(spark, tables_dir, "documents"), id_remainder(5) != 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt outside the held-out fifth."""
    scores = rate_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), id_remainder(5) != 0)
    return scores.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item's words."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), top=10)
