"""Best documents for each query text, through a pipeline of term owners.

The index holds the documents' occurrences of the queries' terms. Terms are dealt
to a few owners, the most telling terms to the first. A bundle, all queries with
the scores so far of one slice of documents, passes from owner to owner: each
stage joins the bundles with the owner's part of the index by cogroup and adds
its terms' contributions. All scores are whole numbers, so their order of
addition doesn't matter.

Between stages a bundle keeps a document only if it can still come among the best
of its slice: what later owners can add at most is known. Slices are of fixed
size, so no group grows with the corpus or with how common a term is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocam.llm.tables import stored

# Characters of queries that are searched for in one pass over the corpus.
BLOCK_CHARACTERS = 4_000_000
SLICE_DOCUMENTS = 8192
OWNERS = 4
# Stands for a missing id inside the index, so that such documents come last.
NO_ID = (1 << 63) - 1
# What one occurrence can add at most, for each unit of a term's weight.
FULL = 1_000_000

INDEX = "owner int, slice long, row long, doc_id long, damping long, terms array<int>, uses array<int>"
BUNDLE = "slice long, item int, rows array<long>, ids array<long>, scores array<long>"

# ASCII letters and digits, A-Z as a-z, and all bytes of other characters are
# parts of terms; the rest separates them.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


def occurrences(docs: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """For each document with terms: their number `n_terms`, and how often it has
    each of the terms in `places`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, terms, uses, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if found := split_terms(text):
                    met = Counter(filter(places.__contains__, found))
                    ids.append(doc_id)
                    sizes.append(len(found))
                    terms.extend(map(places.__getitem__, met))
                    uses.extend(met.values())
                    ends.append(len(terms))
            cuts = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (terms, uses)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "uses"])

    found = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return found.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, uses array<int>")


def deal_terms(index: DataFrame, owner_of: np.ndarray, n_docs: int, all_terms: int) -> DataFrame:
    """The index with each document's terms apart by owner."""
    n_slices = n_docs // SLICE_DOCUMENTS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_, row, doc_id, sizes, terms, uses = batch.columns
            damping = pa.array([25 + 75 * n * n_docs // all_terms for n in sizes.to_pylist()], pa.int64())
            lengths = np.diff(terms.offsets.to_numpy())
            values, counts = terms.flatten().to_numpy(), uses.flatten().to_numpy()
            document = np.repeat(np.arange(len(batch)), lengths)
            owners = owner_of[values]
            for owner in range(OWNERS):
                own = owners == owner
                ends = pa.array(np.append(0, np.cumsum(np.bincount(document[own], minlength=len(batch)))), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x[own], pa.int32())) for x in (values, counts)]
                name = pa.array(np.full(len(batch), owner), pa.int32())
                dealt = pa.RecordBatch.from_arrays([name, slice_, row, doc_id, damping, *lists], names=[c.split()[0] for c in INDEX.split(", ")])
                yield dealt.filter(pa.array(np.diff(ends.to_numpy()) > 0))

    placed = index.withColumn("row", F.monotonically_increasing_id()).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    return placed.select(F.pmod(F.xxhash64("row"), F.lit(n_slices)).alias("slice"), "row", "doc_id", "n_terms", "terms", "uses").mapInArrow(deal, INDEX)


@dataclass(frozen=True)
class Stage:
    """What an owner adds: for each query its terms there, with repeats, and the
    most that later owners can add to a score."""

    weights: np.ndarray
    queries: list[list[tuple[int, int]]]
    still_open: list[int]
    top: int

    def add(self, key: tuple, bundles: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        kept = {item: (rows, ids, scores) for _, item, rows, ids, scores in bundles.itertuples(index=False)}
        rows = np.concatenate([*(x[0] for x in kept.values()), index["row"].to_numpy(np.int64)])
        ids = np.concatenate([*(x[1] for x in kept.values()), index["doc_id"].to_numpy(np.int64)])
        rows, first = np.unique(rows, return_index=True)
        ids = ids[first]

        terms, places, gains = self.contributions(index, rows)
        edges = np.searchsorted(terms, np.arange(len(self.weights) + 1))
        found = []
        for item, (own, rest) in enumerate(zip(self.queries, self.still_open, strict=True)):
            scores = np.zeros(len(rows), np.int64)
            if item in kept:
                scores[np.searchsorted(rows, kept[item][0])] = kept[item][2]
            for term, repeats in own:
                span = slice(edges[term], edges[term + 1])
                scores[places[span]] += repeats * gains[span]
            held = np.flatnonzero(scores)
            if len(held) > self.top:
                least = np.partition(scores[held], len(held) - self.top)[len(held) - self.top]
                held = held[scores[held] + rest >= least]
                if not rest:  # the last stage: equal scores go by id
                    held = held[np.lexsort((rows[held], ids[held], -scores[held]))[: self.top]]
            if len(held):
                found.append((key[0], item, rows[held], ids[held], scores[held]))
        return pd.DataFrame(found, columns=["slice", "item", "rows", "ids", "scores"])

    def contributions(self, index: pd.DataFrame, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, place of the document and contribution of every occurrence."""
        if not len(index):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = index["terms"].map(len).to_numpy()
        terms, uses = np.concatenate(index["terms"].to_list()), np.concatenate(index["uses"].to_list()).astype(np.int64)
        damping = np.repeat(index["damping"].to_numpy(), lengths)
        gains = self.weights[terms] * (1_000_000_000 * uses // (1000 * uses + 8 * damping))
        places = np.repeat(np.searchsorted(rows, index["row"].to_numpy()), lengths)
        order = np.argsort(terms, kind="stable")
        return terms[order], places[order], gains[order]


def pass_through(bundles: DataFrame, index: DataFrame, stage: Stage) -> DataFrame:
    """The bundles after the owner of `index` has added its contributions."""
    meet = bundles.groupBy("slice").cogroup(index.groupBy("slice"))
    return meet.applyInPandas(lambda key, left, right: stage.add(key, left, right), BUNDLE)


def search_documents(
    docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The `top` documents of each query: `item_id`, `rank`, `doc_id`, `score`.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z count as a-z. A score sums, over the query's terms with repeats, a
    weight that falls with the documents holding the term, times a share that
    rises with its uses in the document and falls with the document's length.
    Equal scores go by ascending `doc_id`, documents without id last.

    Documents without terms, null ones too, are never found, and queries without
    terms find nothing. Rows that repeat an id are documents each. Equal rows of
    queries count once; an id with several texts has one list for each of them.
    Other columns are ignored. Queries are taken in blocks of bounded size.
    """
    spark = docs.sparkSession
    wanted = queries.select(F.col(query_id_col).cast("long").alias("item_id"), F.col(query_text_col).cast("string").alias("body")).where("body is not null").distinct()
    size = wanted.agg(F.coalesce(F.sum(F.length("body")), F.lit(0))).first()[0]
    n_blocks = size // BLOCK_CHARACTERS + 1
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(n_blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(n_blocks)) == block).collect()
        items = [(r["item_id"], terms) for r in rows if (terms := Counter(split_terms(r["body"])))]
        if items:
            found = found.union(_search_block(docs, items, top, id_col, text_col))
    return found


def _search_block(docs: DataFrame, items: list[tuple[int, Counter]], top: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    places = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    index = stored(occurrences(docs, places, id_col, text_col), "term-index")
    n_docs, all_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(places), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    # Rare terms, the most telling ones, come first; each owner has about the
    # same number of occurrences.
    order = np.argsort(holding, kind="stable")
    before = np.cumsum(holding[order]) - holding[order]
    owner_of = np.empty(len(places), np.int64)
    owner_of[order] = before * OWNERS // max(1, holding.sum())
    owned = stored(deal_terms(index, owner_of, n_docs, all_terms), "term-owners", ["owner"])

    bundles = spark.createDataFrame([], BUNDLE)
    for owner in range(OWNERS):
        shares = [[(places[t], n) for t, n in terms.items() if owner_of[places[t]] == owner] for _, terms in items]
        later = [sum(int(weights[places[t]]) * n * FULL for t, n in terms.items() if owner_of[places[t]] > owner) for _, terms in items]
        here = owned.where(F.col("owner") == owner).drop("owner")
        stage = Stage(weights, shares, later, top)
        bundles = stored(pass_through(bundles, here, stage), "search-bundles")

    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    best = bundles.select("item", F.explode(F.arrays_zip("rows", "ids", "scores")).alias("d")).select("item", "d.*")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("scores"), "ids", "rows"))
    best = best.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("ids", F.lit(NO_ID)).alias("doc_id"), F.col("scores").alias("score"))
