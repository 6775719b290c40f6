"""Benchmark passages in a corpus, also with small edits.

A passage within k edits of a test item leaves at least one of k + 1 pieces of
the item untouched. So every item is cut into that many pieces, one automaton
finds all exact piece hits in a single pass over each text, and the text around
a hit is compared with the whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edits allowed per character of a test item.
ERROR_RATE = 0.08
# Characters of test items whose pieces are searched for in one pass.
BLOCK_CHARACTERS = 4_000_000

MATCHES = "doc_id long, item_id long, distance int, start int, length int"


def canonical(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


@dataclass(frozen=True)
class Item:
    item_id: int
    text: str
    budget: int
    places: dict[str, int]  # bits of the positions where each character stands


def make_item(item_id: int, text: str, error_rate: float) -> Item:
    places: dict[str, int] = {}
    for i, letter in enumerate(text):
        places[letter] = places.get(letter, 0) | 1 << i
    return Item(item_id, text, int(len(text) * error_rate), places)


def pieces(item: Item) -> Iterator[tuple[int, str]]:
    """Cut an item into one more piece than its budget has edits."""
    n, count = len(item.text), item.budget + 1
    for k in range(count):
        start, end = k * n // count, (k + 1) * n // count
        yield start, item.text[start:end]


def closest(item: Item, text: str) -> tuple[int, int]:
    """Least edit distance of the item to any stretch of `text`, and where the
    first such stretch ends."""
    size = len(item.text)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    best, end = size, 0
    for at, letter in enumerate(text, 1):
        match = item.places.get(letter, 0)
        vertical = match | minus
        match |= (((match & plus) + plus) ^ plus) & full
        up, down = minus | (full & ~(match | plus)), plus & match
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if distance < best:
            best, end = distance, at
    return best, end


def piece_finder(items: list[Item]) -> ahocorasick.Automaton:
    found: dict[str, list[tuple[Item, int]]] = {}
    for item in items:
        for offset, piece in pieces(item):
            found.setdefault(piece, []).append((item, offset))
    automaton = ahocorasick.Automaton()
    for piece, users in found.items():
        automaton.add_word(piece, (len(piece), users))
    automaton.make_automaton()
    return automaton


def find_items(text: str, finder: ahocorasick.Automaton) -> dict[int, tuple[int, int, int]]:
    """Closest match of each item in a canonical text: edits, start, length."""
    best: dict[int, tuple[int, int, int]] = {}
    tried: set[tuple[int, int]] = set()
    for last, (size, users) in finder.iter(text):
        for item, offset in users:
            start, length = last + 1 - size - offset, len(item.text)
            if (item.item_id, start) in tried:
                continue
            tried.add((item.item_id, start))
            known = best.get(item.item_id)
            if known and known[0] == 0:
                continue
            if start >= 0 and text.startswith(item.text, start):
                best[item.item_id] = (0, start, length)
                continue
            low = max(0, start - item.budget)
            distance, end = closest(item, text[low : start + length + item.budget])
            if distance <= item.budget and (known is None or distance < known[0]):
                begin = max(low, low + end - length)
                best[item.item_id] = (distance, begin, low + end - begin)
    return best


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that quote a test item, with the closest match of each.

    Texts and items are compared without regard to case and kinds of white
    space. A match has at most `error_rate` edits per character of the item
    (short items must match exactly). Returns `doc_id`, `item_id`, `distance`
    in edits, and `start` and `length` in the canonical text (about, where there
    are edits). Null or blank items and texts match nothing; rows that repeat an
    id are searched each. Items are taken in blocks of bounded size, one pass
    over the corpus per block, so a benchmark of any size works.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("body")).where(
        "item_id is not null and trim(body) <> ''"
    )
    size = items.agg(F.coalesce(F.sum(F.length("body")), F.lit(0))).first()[0]
    n_blocks = size // BLOCK_CHARACTERS + 1
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    found = spark.range(0).selectExpr("id AS doc_id", "id AS item_id", "0 AS distance", "0 AS start", "0 AS length")
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(n_blocks)) == block).collect()
        known = [(r["item_id"], canonical(r["body"])) for r in rows]
        if known := [x for x in known if x[1]]:
            found = found.union(texts.mapInArrow(_searcher(known, error_rate), MATCHES))
    return found


def _searcher(known: list[tuple[int, str]], error_rate: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = piece_finder([make_item(i, text, error_rate) for i, text in known])
        for batch in batches:
            rows = [
                (doc_id, item_id, *match)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for item_id, match in find_items(canonical(text), finder).items()
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "distance", "start", "length"]
            )

    return search
