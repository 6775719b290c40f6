"""Token ids of a corpus as Parquet files for selective reads.

Documents are range-partitioned and sorted by id, encoded, and written with the
ids as a list column. Ids are dictionary encoded (about two bytes each), lengths
delta encoded, and row groups and pages are small enough that the page index
finds one document or a stretch of metadata without reading the rest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Parquet's second writer version delta encodes integers without a dictionary.
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}
FILE_SCHEMA = "doc_id long, block int, n_tokens int, tokens array<int>"

# How many words and word parts a worker remembers before it starts afresh.
REMEMBERED = 600_000
# The tokenizer's own rule for word parts.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# str.split() takes these for white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, int]:
    """The letters by which byte-level tokenizers write the 256 bytes: printable
    Latin-1 as itself, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 0x100 + i for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Ids of white-space separated words as little-endian bytes, filled on
    demand. The tokenizer drops white space and never joins word parts, so a
    text's ids are those of its words in a row."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = word.isascii()
        text = word.lower() if plain else self.normalize(word)
        if plain and text.isalpha():  # one part
            ids = self.parts.get(text) or self._part(text)
        else:
            ids = b"".join([self.parts.get(p) or self._part(p) for p in PARTS.findall(text)])
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        if len(self.parts) >= REMEMBERED:
            self.parts.clear()
        plain = part.isascii() and part.isprintable()
        written = part if plain else part.encode().decode("latin-1").translate(self.letters)
        ids = self.parts[part] = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(written)])
        return ids

    def encode(self, text: str) -> bytes:
        if _SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    encoder: Callable[[str], WordEncoder] = word_encoder,
) -> None:
    """Encode every whole text, end it with `end_id`, and write the corpus to
    `path` in ascending id order (null ids first; a null text is empty; rows
    that repeat an id stay side by side). `block` numbers the files in order.
    `tokenizer_file` must exist on every executor."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block, end = encoder(tokenizer_file), TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                ids = [words.encode(text or "") + end for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ids), block, np.int32)), pa.array(np.diff(ends).astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    names=["doc_id", "block", "n_tokens", "tokens"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("body"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "body")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """Token lists, for an id range if given; the filter skips row groups and
    pages. Select the other columns alone to leave the ids unread."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    if first_id is not None:
        files = files.where(F.col("doc_id") >= first_id)
    return files if last_id is None else files.where(F.col("doc_id") <= last_id)


def token_checksums(files: DataFrame) -> DataFrame:
    """CRC-32 of each document's ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            offsets, values = tokens.offsets.to_numpy() * 4, memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(2).cast(pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "block", "n_tokens", "ids_crc32"])

    return files.select("doc_id", "block", "n_tokens", "tokens").mapInArrow(check, "doc_id long, block int, n_tokens long, ids_crc32 long")


def with_starts(lengths: DataFrame, files: DataFrame) -> DataFrame:
    """Add `start`, the number of ids in all documents before a row. `files` are
    summed first, by their lengths alone; rows are then added up within their
    own file."""
    totals = files.groupBy("block").agg(F.sum("n_tokens").alias("total"))
    before = totals.withColumn("before", F.sum("total").over(Window.orderBy("block")) - F.col("total")).drop("total")
    inside = Window.partitionBy("block").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = lengths.withColumn("upto", F.sum("n_tokens").over(inside))
    return summed.join(before, "block").withColumn("start", F.col("before") + F.col("upto") - F.col("n_tokens")).drop("before", "upto")
