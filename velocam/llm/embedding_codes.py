"""Near-duplicate embeddings through learnt binary codes.

A rotation learnt by iterative quantisation turns each vector into a balanced
binary code in which similar vectors differ in few bits. Codes are cut into
chunks, one hash table each; vectors that agree on a chunk up to one bit are
candidates, and their cosine is then computed from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocam.llm.components import connected_components
from velocam.llm.tables import stored

# Vectors that a rotation is learnt from, at most.
MAX_SAMPLE = 20_000
CODE_BITS = 64
CHUNK_BITS = 16
# Candidates may differ in this share of all code bits. At a cosine of 0.98 a
# bit differs with a probability of about 0.06.
BIT_SHARE = 0.3


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code: principal directions,
    rotated until the projected sample lies close to the corners of a cube."""
    centre = sample.mean(axis=0)
    # The covariance has one row per dimension, however many vectors there are.
    _, axes = np.linalg.eigh(np.atleast_2d(np.cov(sample, rowvar=False, bias=True)))
    axes = axes[:, ::-1][:, :bits]
    projected = (sample - centre) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(11).normal(size=(bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return centre, axes @ rotation


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def encode_vectors(vectors: DataFrame, centre: np.ndarray, projection: np.ndarray) -> DataFrame:
    """Add `code`, up to 64 bits, to `node`, `label` and `vector`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.uint64(1) << np.arange(projection.shape[1], dtype=np.uint64)
        for batch in batches:
            if batch.num_rows:
                signs = (_unit(_matrix(batch.column(2))) - centre) @ projection >= 0
                codes = (signs * places).sum(axis=1, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], names=["node", "label", "vector", "code"])

    return vectors.select("node", "label", "vector").mapInArrow(encode, "node long, label long, vector array<double>, code long")


def candidate_pairs(coded: DataFrame, bits: int) -> DataFrame:
    """Pairs `a` < `b` of one label whose codes agree on a chunk up to one bit."""
    chunks = range(0, bits, CHUNK_BITS)
    parts = [F.shiftrightunsigned("code", at).bitwiseAND(F.lit((1 << min(CHUNK_BITS, bits - at)) - 1)) for at in chunks]
    table = F.array(*[F.struct(F.lit(i).alias("chunk"), part.alias("value")) for i, part in enumerate(parts)])
    entries = coded.select("node", "label", "code", F.explode(table).alias("t")).select("node", "label", "code", "t.*")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(CHUNK_BITS)])
    probes = entries.withColumn("flip", F.explode(flips)).select(
        F.col("node").alias("b"), "label", F.col("code").alias("code_b"), "chunk", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
    )
    met = entries.withColumnRenamed("node", "a").join(probes, ["label", "chunk", "value"])
    close = F.bit_count(F.col("code").bitwiseXOR(F.col("code_b"))) <= int(bits * BIT_SHARE)
    return met.where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def similar_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose cosine, in double precision, reaches `threshold`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = _matrix(batch.column(2)), _matrix(batch.column(3))
                norms = np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))
                yield batch.select([0, 1]).filter(pa.array((left * right).sum(axis=1) / norms >= threshold))

    left = vectors.select(F.col("node").alias("a"), F.col("vector").alias("left_vector"))
    right = vectors.select(F.col("node").alias("b"), F.col("vector").alias("right_vector"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left_vector", "right_vector")
    return both.mapInArrow(compare, "a long, b long")


def _comparable(vector: Column, label: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine reaches `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (other vectors linked
    directly), `component_id` (smallest id that links reach) and `kept` (it is
    that id). Vectors that are null, empty or zero, or hold null or non-finite
    values, and vectors without a label link with nothing. Equal vectors are
    compared as one and counted as many. Vectors of different lengths never
    link; each length has its own rotation.
    """
    vector, label = F.col(vector_col).cast("array<double>"), F.col(label_col).cast("long")
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), label.alias("label"), vector.alias("vector"))
    usable = _comparable(F.col("vector"), F.col("label"))
    keyed = rows.select("vec_id", "label", "vector", F.when(usable, F.xxhash64("label", "vector")).alias("k1"), F.when(usable, F.xxhash64("vector", "label")).alias("k2"))
    classes = keyed.where("k1 is not null").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    classes = stored(classes.where("node is not null"), "vector-classes")
    links = None
    for size, total in classes.groupBy(F.size("vector")).count().collect():
        same = classes.where(F.size("vector") == size)
        chosen = same.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < max(1, int(1_000_000 * min(1.0, MAX_SAMPLE / total))))
        sample = np.array([r[0] for r in chosen.select("vector").collect()] or [r[0] for r in same.select("vector").limit(1).collect()])
        bits = min(CODE_BITS, size)
        coded = stored(encode_vectors(same, *learn_rotation(_unit(sample), bits)), "vector-codes")
        found = similar_pairs(candidate_pairs(coded, bits), coded, threshold)
        links = found if links is None else links.union(found)
    if links is None:
        links = embeddings.sparkSession.createDataFrame([], "a long, b long")
    links = stored(links, "vector-links")

    sizes = classes.select("node", "copies")
    both = links.union(links.select("b", "a")).join(sizes.withColumnRenamed("node", "b"), "b")
    others = both.groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    reached = classes.select("k1", "k2", "node", "copies").join(others, "node", "left").join(connected_components(links), "node", "left")
    reached = reached.select(
        "k1", "k2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    linked = keyed.where("k1 is not null").select("vec_id", "k1", "k2").join(reached, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    alone = keyed.where("k1 is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
