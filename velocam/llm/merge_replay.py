"""Byte-level BPE by replaying the merges over all words at once.

A batch's new words are laid out as one sequence of symbols. An inverted index
holds, for every merge, the positions where its pair stands. Merges are applied
in rank order, each to all its positions together, and only the neighbours of a
merged pair are looked up again and entered in the index.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.llm.words import text_blocks, text_buffer

# How the vocabulary's makers split text before merging.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_DOUBLE_SPACE = re.compile(r"\s\s")
# How many words a worker remembers before it starts afresh.
REMEMBERED = 600_000
# Bytes of texts that are encoded together.
RUN_BYTES = 4_000_000
# New words that are merged together.
WORDS_AT_ONCE = 30_000
_NONE = np.int64(1 << 40)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTable:
    """Which pairs of tokens merge, and into what; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pairs, self.merged = np.append(table[:, 0], np.int64(-1)), np.append(table[:, 1], _NONE)
        self.pairs[-1] = np.iinfo(np.int64).max
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in tokens])
        self.lengths = np.zeros(ids.max() + 1, np.int64)
        self.lengths[ids] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(tokens), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], _NONE)

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word, merged on its own."""
        found = [np.array([self.ranks[w]]) if w in self.ranks else None for w in words]
        rest = [w for w, ids in zip(words, found, strict=True) if ids is None]
        if rest:
            replayed = iter(self._replay(rest))
            found = [next(replayed) if ids is None else ids for ids in found]
        return found

    def _replay(self, words: list[bytes]) -> list[np.ndarray]:
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        n = len(symbols)
        ends = np.cumsum([len(w) for w in words])
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = -1
        before[0] = before[ends[:-1]] = -1
        alive = np.ones(n, bool)

        waiting = np.full(n, _NONE)  # rank of the merge that a position stands ready for
        open_at = np.flatnonzero(after >= 0)
        waiting[open_at] = self.rank(symbols[open_at], symbols[open_at + 1])
        order = np.argsort(waiting, kind="stable")
        order = order[: np.searchsorted(waiting[order], _NONE)]
        cuts = np.flatnonzero(np.diff(waiting[order], prepend=-1))
        ready = waiting[order[cuts]].tolist() if len(order) else []
        index: dict[int, list] = {rank: [part] for rank, part in zip(ready, np.split(order, cuts[1:]), strict=True)} if ready else {}
        heap = list(index)
        heapq.heapify(heap)

        while heap:
            rank = heapq.heappop(heap)
            entries = index.pop(rank)
            places = entries[0] if len(entries) == 1 and isinstance(entries[0], np.ndarray) else np.unique(np.hstack(entries))
            places = places[waiting[places] == rank]
            if not len(places):
                continue
            following = after[places]
            if len(places) > 1 and (following[:-1] == places[1:]).any():  # a run such as "aaa": every other pair, from the left
                touching = np.append(False, following[:-1] == places[1:])
                run_start = np.maximum.accumulate(np.where(touching, 0, np.arange(len(places))))
                places = places[(np.arange(len(places)) - run_start) % 2 == 0]
                following = after[places]
            beyond = after[following]
            symbols[places] = rank
            alive[following] = False
            waiting[following] = _NONE
            after[places] = beyond
            inner = beyond >= 0
            before[beyond[inner]] = places[inner]
            waiting[places] = _NONE
            previous = before[places]
            changed = np.concatenate([previous[previous >= 0], places[inner]])
            if len(changed):
                fresh = self.rank(symbols[changed], symbols[after[changed]])
                waiting[changed] = fresh
                for new_rank, place in zip(fresh.tolist(), changed.tolist(), strict=True):
                    if new_rank != _NONE:
                        if new_rank not in index:
                            index[new_rank] = []
                            heapq.heappush(heap, new_rank)
                        index[new_rank].append(place)
        left = np.cumsum(alive)
        return np.split(symbols[alive], left[ends - 1][:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.text[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))].tobytes()


class CorpusEncoder:
    """Encodes texts batch by batch and remembers the words it has met.

    In a text without two white-space characters in a row, every space starts a
    new word, so the text is cut there first and the split pattern only runs on
    words not met before. Texts are cut one at a time, as the words of a whole
    batch would take many times its memory.
    """

    def __init__(self, table: MergeTable):
        self.table = table
        self.words: dict[str, bytes] = {}  # a word after a space -> its ids

    def _piece_ids(self, split: list[list[str]]) -> dict[str, bytes]:
        """The ids of the matches of the split pattern in some texts."""
        pieces = list({piece for found in split for piece in found})
        ids = self.table.encode_words([piece.encode() for piece in pieces])
        return {piece: found.astype("<u4").tobytes() for piece, found in zip(pieces, ids, strict=True)}

    def _learn(self, words: list[str]) -> None:
        split = [PATTERN.findall(" " + word) for word in words]
        ids = self._piece_ids(split).__getitem__
        self.words.update((word, b"".join(map(ids, pieces))) for word, pieces in zip(words, split, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        plain = [not _DOUBLE_SPACE.search(text) for text in texts]
        new: set[str] = set()
        for text, is_plain in zip(texts, plain, strict=True):
            if is_plain:
                new.update(word for word in text.split(" ")[1:] if word not in self.words)
        unknown = list(new)
        for at in range(0, len(unknown), WORDS_AT_ONCE):
            self._learn(unknown[at : at + WORDS_AT_ONCE])
        first = [PATTERN.findall(text.split(" ", 1)[0] if is_plain else text) for text, is_plain in zip(texts, plain, strict=True)]
        ids = self._piece_ids(first).__getitem__
        known = self.words.__getitem__
        return [
            b"".join([*map(ids, start), *map(known, text.split(" ")[1:] if is_plain else ())])
            for text, start, is_plain in zip(texts, first, plain, strict=True)
        ]


@cache
def merge_table(ranks_file: str) -> MergeTable:
    """The merges of a rank file, read once by each worker."""
    return MergeTable(read_ranks(ranks_file))


def _encoded(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[tuple[pa.RecordBatch, list[bytes], MergeTable]]:
    """Runs of rows with the ids of their texts. Words and their symbols take some
    fifty times the memory of a text, so a run's texts are of bounded length
    together; the words met are forgotten with the task, as workers live on."""
    table = merge_table(ranks_file)
    encoder = CorpusEncoder(table)
    for batch in batches:
        offsets = text_buffer(batch.column(1))[1]
        for start, end in text_blocks(offsets, RUN_BYTES):
            run = batch.slice(start, end - start)
            yield run, encoder.encode([text or "" for text in run.column(1).to_pylist()]), table


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `ids` of every whole text, without special tokens. A null or
    empty text has no ids; repeated rows are encoded each; other columns are
    left out. `ranks_file` must exist on every executor."""

    def encode(batches):
        for batch, ids, _ in _encoded(batches, ranks_file):
            lists = [np.frombuffer(x, "<i4") for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """`doc_id` and `content`, the bytes that each row's `ids` stand for."""

    def decode(batches):
        table = merge_table(ranks_file)
        for batch in batches:
            texts = [table.decode(np.asarray(ids or [], np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, content binary")


def round_trip(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again, in one pass over the
    corpus: `n_tokens`, and SHA-256 of the ids (little-endian 32-bit) and of the
    decoded bytes. Rows as in `encode_texts`."""

    def digest(batches):
        for batch, ids, table in _encoded(batches, ranks_file):
            decoded = [table.decode(np.frombuffer(x, "<u4").astype(np.int64)) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(digest, columns)
