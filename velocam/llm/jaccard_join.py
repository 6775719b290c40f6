"""Exact Jaccard join of documents on word n-grams, split by set size.

A document is the set of its distinct word n-grams. Two documents link when
their sets' Jaccard similarity reaches the threshold. The join never compares
documents that have nothing decisive in common:

- Equal sets are one class; each batch of documents enters a class once.
- A *light* (small) set enumerates all its subsets of the overlap size that a
  link to any admissible partner size needs; linked light sets share one.
- A *heavy* (large) set is cut by hash into more pieces than a linked pair can
  have differences, so linked sets agree on at least one whole piece. Each piece
  is an entry of an inverted list, and the lists are scanned. (Lists over
  single n-grams would put every document quoting a common passage into one
  list; a whole piece rarely lies inside a shared passage.)
- The boundary is the set size up to which enumerating subsets costs less than
  writing and scanning lists.

Sets that meet under a key are compared in blocks: small sets directly, large
ones by a parity sketch whose bit differences never exceed the true number of
differing n-grams, so it rules out pairs without error. A block yields a
spanning forest of its clear links plus every pair too close to the threshold
to call, which is then settled on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocam.llm.components import connected_components
from velocam.llm.tables import possibly_among, stored
from velocam.llm.words import hash_words, mix, text_blocks, text_buffer

# Sets up to this size travel whole; larger ones as a parity sketch.
WHOLE_SET = 160
# One spare piece for so many that a linked pair can differ in.
SPARE_SHARE = 10
# What scanning one list entry costs against writing one subset key.
LIST_COST = 8
# Sets whose members or keys a task sends on together.
SETS_AT_ONCE = 1000
# Sets of one list that are compared in one task.
BLOCK = 1024

SETS = "doc_id long, n_shingles long, digest_a long, digest_b long, members array<long>, sketch binary"


def overlap_needed(total: int | np.ndarray, percent: int):
    """Smallest intersection with which sets of `total` members together link."""
    return -(-percent * total // (100 + percent))


@cache
def size_levels(percent: int) -> np.ndarray:
    """Lower bounds of size levels such that linked sets lie in one level or in
    neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


@cache
def pieces(level: int, percent: int) -> int:
    """Number of pieces at a level: one more than a linked pair can differ in."""
    top = int(size_levels(percent)[level + 1]) - 1
    return max(n + m - 2 * overlap_needed(n + m, percent) for n in range(max(1, top - 200), top + 1) for m in (n, n * 100 // percent)) + 1


@cache
def subset_sizes(n: int, percent: int) -> tuple[int, ...]:
    """Overlaps that links of a set of `n` members to all admissible sizes need."""
    partners = range(-(-n * percent // 100), n * 100 // percent + 1)
    return tuple(sorted({overlap_needed(n + m, percent) for m in partners}))


@cache
def light_boundary(percent: int) -> int:
    """Largest set size for which enumerating subsets is the cheaper way."""
    n = 1
    while True:
        level = int(np.searchsorted(size_levels(percent), n + 1, side="right")) - 1
        lists = pieces(level, percent) + (pieces(level - 1, percent) if level else 0)
        if sum(comb(n + 1, c) for c in subset_sizes(n + 1, percent)) > LIST_COST * lists:
            return n
        n += 1


def subset_keys(members: np.ndarray, percent: int) -> list[np.ndarray]:
    """A key for every subset of each needed size: the sum of all members less
    the sum of those left out."""
    spread = mix(members ^ np.uint64(0x5BD1))
    total, found = spread.sum(keepdims=True), []
    for size in subset_sizes(len(members), percent):
        left_out = np.zeros(1, np.uint64)
        last = np.full(1, -1)
        for _ in range(len(members) - size):  # each step leaves out one later member
            picks = [np.arange(at + 1, len(members)) for at in last]
            left_out = np.concatenate([s + spread[p] for s, p in zip(left_out, picks, strict=True)])
            last = np.concatenate(picks)
        found.append(mix((total - left_out) ^ mix(np.array([size], np.uint64))))
    return found


def list_keys(members: np.ndarray, percent: int) -> list[np.ndarray]:
    """A key for every piece of a sorted set, at its own size level and at the
    one below, where smaller partners are.

    Unrelated sets agree on pieces that are empty in both. So sets are cut into a
    few spare pieces: linked ones then agree on more pieces than there are spare
    ones, and a set with no more empty pieces than that needs no keys for them."""
    level = int(np.searchsorted(size_levels(percent), len(members), side="right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members ^ np.uint64(0xC0DE)))])
    found = []
    for at in (level, level - 1):
        if at >= 0:
            spare = pieces(at, percent) // SPARE_SHARE + 1
            n = pieces(at, percent) + spare
            cuts = np.searchsorted(members, (np.arange(1, n) * (2.0**64 / n)).astype(np.uint64))
            ends, starts = np.append(cuts, len(members)), np.append(0, cuts)
            tags = (np.arange(n) * 4096 + at + (1 << 50)).astype(np.uint64)
            keys = mix(sums[ends] - sums[starts] + mix(tags))
            filled = ends > starts
            found.append(keys[filled] if n - filled.sum() <= spare else keys)
    return found


def parity_sketch(members: np.ndarray) -> bytes:
    """One bit per hash value, set when an odd number of members has it. Folding
    a sketch in half gives the sketch of half the length."""
    bits = 1 << max(10, int(8 * len(members) - 1).bit_length())
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text of a batch."""
    data, offsets = text_buffer(column)
    for at, to in text_blocks(offsets):
        hashes, first, _, _ = hash_words(data, offsets[at : to + 1])
        grams = hashes[: max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            grams = mix(grams + np.uint64(k)) + hashes[k : k + len(grams)]
        grams = mix(grams)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - start >= words:
                found = np.sort(grams[start : end - words + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif end > start:  # the whole short sequence is the one member
                whole = np.full(1, end - start, np.uint64)
                for k in range(start, end):
                    whole = mix(whole + np.uint64(77)) + hashes[k]
                yield mix(whole ^ np.uint64(0xFEED))
            else:
                yield grams[:0]


def describe_sets(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Size, digest and comparison form of every document's set."""
    # The smallest set that can share a list with one too large to travel whole.
    sketched_from = WHOLE_SET * percent * percent // 10_000 - 5

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, members, sketches = [], [], [], [], []
            for found in shingle_sets(batch.column(1), words):
                n = len(found)
                sizes.append(n)
                for digests, value in zip((first, second), set_digest(found), strict=True):
                    digests.append(value)
                members.append(found.view(np.int64) if n <= WHOLE_SET else None)
                sketches.append(parity_sketch(found) if n > sketched_from else None)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = zip((sizes, first, second, members, sketches), kinds, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in columns)], names=[c.split()[0] for c in SETS.split(", ")])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(describe, SETS)


def set_digest(members: np.ndarray) -> tuple[int, int]:
    if not len(members):
        return 0, 0
    return int(mix(members).sum().view(np.int64)), int(mix(members ^ np.uint64(0xABCDEF)).sum().view(np.int64))


def join_keys(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """`doc_id` and `key` for every key of every set, made from the texts again:
    there are many, so they go to the join without being stored. Of equal sets in
    a batch, the one with the smallest id joins."""
    boundary = light_boundary(percent)

    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen: dict[tuple, tuple[int, np.ndarray]] = {}
            for doc_id, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words), strict=True):
                if len(found) and doc_id is not None:
                    digest = (*set_digest(found), len(found))
                    if digest not in chosen or doc_id < chosen[digest][0]:
                        chosen[digest] = doc_id, found
            ids, keys = [], []
            for at, (doc_id, found) in enumerate(chosen.values(), 1):
                own = subset_keys(found, percent) if len(found) <= boundary else []
                if len(found) > boundary * percent // 100:
                    own = own + list_keys(found, percent)
                ids.append(np.full(sum(map(len, own)), doc_id))
                keys += own
                if at % SETS_AT_ONCE == 0 or at == len(chosen):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys).view(np.int64))], names=["doc_id", "key"])
                    ids, keys = [], []

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(list_all, "doc_id long, key long")


def _forest(n: int, pairs: np.ndarray, root: list[int] | None = None) -> tuple[list[tuple[int, int]], list[int]]:
    root = list(range(n)) if root is None else root

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for i, j in pairs.tolist():
        a, b = top(i), top(j)
        if a != b:
            root[b] = a
            kept.append((i, j))
    return kept, [top(x) for x in range(n)]


def _shared_members(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs, over the members that any two share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(uses > 1) - 1
    keep = uses[place] > 1
    column, owner = common[place[keep]], owner[keep]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(common[-1]) + 1, 4096):
        here = (column >= low) & (column < low + 4096)
        grid = np.zeros((len(sets), 4096), np.float32)
        grid[owner[here], column[here] - low] = 1
        counts += grid @ grid.T
    return counts


def compare_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links among the sets of one block: `sure` ones as a spanning forest, and
    all pairs that the sketch cannot decide."""
    ids, sizes = block["doc_id"].to_numpy(), block["n_shingles"].to_numpy()
    n = len(ids)
    if sizes.max() <= WHOLE_SET:
        shared = _shared_members([np.asarray(x) for x in block["members"]])
        total = sizes[:, None] + sizes[None, :]
        pairs = np.argwhere(np.triu(shared >= overlap_needed(total, percent), 1))
        links, _ = _forest(n, pairs)
        unsure: list = []
    else:
        length = min(map(len, block["sketch"]))
        rows = []
        for sketch in block["sketch"]:
            bits = np.frombuffer(sketch, np.uint64).reshape(-1, length // 8)
            rows.append(np.bitwise_xor.reduce(bits, axis=0))
        rows = np.stack(rows)
        sure, close = [], []
        step = max(1, (1 << 21) // rows.size)
        for at in range(0, n, step):
            differ = np.bitwise_count(rows[at : at + step, None] ^ rows[None]).sum(-1, dtype=np.int64)
            total = sizes[at : at + step, None] + sizes[None]
            most = total - 2 * overlap_needed(total, percent)
            later = np.arange(n)[None] > np.arange(at, min(n, at + step))[:, None]
            hidden = most**2 / (16.0 * length)  # differences that cancel out, on average
            clear = later & (differ + 2 * np.ceil(hidden + 6 * np.sqrt(hidden) + 3) <= most)
            shift = np.array([[at, 0]])
            sure.append(np.argwhere(clear) + shift)
            close.append(np.argwhere(later & (differ <= most) & ~clear) + shift)
        links, root = _forest(n, np.concatenate(sure))
        unsure = [(i, j) for i, j in np.concatenate(close).tolist() if root[i] != root[j]]
    both = np.array([*links, *unsure], np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[both[:, 0]], "b": ids[both[:, 1]], "sure": [True] * len(links) + [False] * len(unsure)})


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose n-gram sets reach the Jaccard similarity.

    Links are those with 100 * intersection >= percent * union. Returns one row
    per input row: `doc_id`, `n_shingles` (set size) and `component_id`, the
    smallest id that links reach. Words are compared without regard to A-Z
    case. A text with fewer words than `words` is one member, its whole
    sequence. Null, empty and blank texts have no members and link with
    nothing. A row with a null id keeps a null component unless its set equals
    another's; rows that repeat an id count as that one document. Other columns
    are ignored.
    """
    sets = stored(describe_sets(docs, id_col, text_col, words, percent), "shingle-sets")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = sets.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))

    entries = join_keys(docs, id_col, text_col, words, percent)
    met = entries.withColumn("uses", F.count("*").over(Window.partitionBy("key"))).where("uses > 1")
    n_blocks = F.ceil(F.col("uses") / BLOCK).cast("int")
    spread = met.withColumn("n_blocks", n_blocks).withColumn("own", F.pmod(F.xxhash64("doc_id", "key"), "n_blocks").cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    blocks = spread.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.array_sort(F.collect_set("doc_id")).alias("ids")
    )
    blocks = stored(blocks.where("size(ids) > 1").select("ids").distinct().select(F.xxhash64("ids").alias("block"), "ids"), "set-blocks")
    placed = compared_together(blocks)
    compared = possibly_among(
        sets.select(F.col("doc_id").alias("id"), "n_shingles", "members", "sketch"), placed.select(F.col("doc_id").alias("id"))
    )
    wanted = compared.withColumnRenamed("id", "doc_id").join(placed, "doc_id")
    # Sizes of linked sets are at most one step apart on this scale.
    step = F.floor(F.log("n_shingles") / math.log(100.2 / percent))
    levels = F.when(F.col("whole"), F.array(step, step + 1)).otherwise(F.array(F.lit(0).cast("long")))
    wanted = wanted.withColumn("level", F.explode(levels)).drop("whole")
    found = wanted.groupBy("block", "level").applyInPandas(lambda block: compare_block(block, percent), "a long, b long, sure boolean")
    found = stored(found.groupBy("a", "b").agg(F.max("sure").alias("sure")), "set-pairs")

    links = found.where("sure").select("a", "b").union(settle(found.where("not sure"), docs, id_col, text_col, words, percent))
    groups = connected_components(links)
    reached = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id")
    )
    empty = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        sets.where("n_shingles > 0").select("doc_id", *digest).join(reached, digest).select("doc_id", "n_shingles", "component_id").union(empty)
    )


def compared_together(blocks: DataFrame) -> DataFrame:
    """`block` and `doc_id` for the sets that are compared in one task; `whole`
    tells that a block holds sets of any size.

    Near copies meet under many keys in ever other company. Where all that hang
    together by shared keys fit one block, they are compared once, together;
    larger clusters are compared key by key.
    """
    links = blocks.select(F.col("ids")[0].alias("a"), F.explode("ids").alias("b"))
    clusters = stored(connected_components(links), "set-clusters")
    large = clusters.groupBy("component").count().where(F.col("count") > BLOCK).select("component")
    whole = clusters.join(large, "component", "left_anti").select(F.col("component").alias("block"), F.col("node").alias("doc_id"), F.lit(True).alias("whole"))
    crowded = clusters.join(large, "component", "left_semi").select("node")
    by_key = blocks.join(crowded, F.col("ids")[0] == F.col("node"), "left_semi")
    return whole.union(by_key.select("block", F.explode("ids").alias("doc_id"), F.lit(False).alias("whole")))


def settle(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Keep the pairs that link by their full sets, made anew from the texts of
    the few documents concerned."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), SETS_AT_ONCE):
                batch = rows.slice(at, SETS_AT_ONCE)
                found = [x.view(np.int64) for x in shingle_sets(batch.column(1), words)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "items"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
    # The joins below drop the few others that pass; joining here would shuffle texts.
    full = possibly_among(texts, ids).mapInArrow(whole, "id long, items array<long>")
    left = full.select(F.col("id").alias("a"), F.col("items").alias("left_items"))
    right = full.select(F.col("id").alias("b"), F.col("items").alias("right_items"))
    shared = F.size(F.array_intersect("left_items", "right_items"))
    total = F.size("left_items") + F.size("right_items")
    return pairs.join(left, "a").join(right, "b").where(shared * (100 + percent) >= total * percent).select("a", "b")
