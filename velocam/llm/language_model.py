"""Log-probabilities of whole documents under a recurrent language model.

A token's probability has two factors: its class, which a gated recurrent
network predicts from everything before it in the document, and the token
within its class, by its count in all training documents. The most frequent
words are classes of their own; all others are classed by how they end, which
tells languages and word forms apart.

Counts cover the whole corpus. The frequent words, whose number is bounded, go
to every task; the rare words of each document meet their counts in a join. The
network learns from all training documents: in each round, tasks start from the
same weights, read their share of the texts, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocam.llm.recurrent_cell import Cell, Learner, new_cell, score_texts
from velocam.llm.tables import stored
from velocam.llm.words import hash_words, mix, text_blocks, text_buffer

# Words whose counts every task holds, at most.
FREQUENT_WORDS = 400_000
# Words that are classes of their own; then endings, with and without a mark.
SINGLE_WORDS, ENDINGS = 63, 32
N_CLASSES = SINGLE_WORDS + 2 * ENDINGS + 1
END_CLASS = N_CLASSES - 1
END = np.uint64(0xE0D0E0D0E0D0E0D1)
WIDTH = 24
# Times that weights are averaged, and tokens to learn from at least: a smaller
# corpus is read repeatedly.
ROUNDS = 6
LEAST_TOKENS = 2_000_000
# Tokens that a task holds while it learns.
HELD_TOKENS = 500_000
RATE = 0.01

_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def ending_classes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Class of each word by its last two bytes before a closing mark."""
    marked = _MARK[data[stops]] & (stops > starts)
    last = stops - marked
    pair = _LOWER[data[last]] << np.uint64(8) | np.where(last > starts, _LOWER[data[np.maximum(last - 1, 0)]], np.uint64(0))
    return (SINGLE_WORDS + (mix(pair) % np.uint64(ENDINGS)).astype(np.int64) + ENDINGS * marked).astype(np.int64)


def tokens_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of documents: token hashes with one end token each, ending
    classes, and where each document starts."""
    data, offsets = text_buffer(column)
    for at, to in text_blocks(offsets):
        words, first, starts, stops = hash_words(data, offsets[at : to + 1])
        ends = first[1:]
        yield np.insert(words, ends, END), np.insert(ending_classes(data, starts, stops), ends, END_CLASS), first + np.arange(len(first))


@dataclass(frozen=True)
class Vocabulary:
    """Totals of the training tokens, and the frequent ones by hash."""

    tokens: int
    distinct: int
    words: np.ndarray  # sorted
    counts: np.ndarray
    single: np.ndarray  # class of a single word, else -1
    class_tokens: np.ndarray
    class_words: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the frequent ones, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def classes(self, places: np.ndarray, endings: np.ndarray) -> np.ndarray:
        single = np.where(places >= 0, self.single[places] if len(self.single) else -1, -1)
        return np.where(single >= 0, single, endings)


def count_tokens(texts: DataFrame) -> DataFrame:
    """`word`, `class` and `uses` of every token of all texts (`body`)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for words, classes, _ in tokens_of(batch.column(0)):
                found, first, uses = np.unique(words, return_index=True, return_counts=True)
                parts.append((found, classes[first], uses))
            if parts:
                words, classes, uses = map(np.concatenate, zip(*parts, strict=True))
                found, first, place = np.unique(words, return_index=True, return_inverse=True)
                sums = np.bincount(place, uses).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(classes[first].astype(np.int32)), pa.array(sums)], names=["word", "class", "uses"])

    counted = texts.select("body").mapInArrow(count, "word long, class int, uses long")
    return counted.groupBy("word").agg(F.min("class").alias("class"), F.sum("uses").alias("uses"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals from all counts, and the words frequent enough that no more than
    FREQUENT_WORDS are as frequent."""
    by_uses = counts.groupBy(F.least("uses", F.lit(100_000)).alias("uses")).agg(F.count("*").alias("words"))
    held, least = 0, 1 << 62
    for uses, words in sorted(by_uses.collect(), reverse=True):
        if (held := held + words) > FREQUENT_WORDS:
            break
        least = uses
    table = counts.where(F.col("uses") >= least).toPandas()
    table["word"] = table["word"].to_numpy().view(np.uint64)
    table = table.sort_values("word")
    words, uses, classes = table["word"].to_numpy(), table["uses"].to_numpy(), table["class"].to_numpy()
    single = np.full(len(words), -1)
    top = np.lexsort((words, -uses))
    top = top[words[top] != END][:SINGLE_WORDS]
    single[top] = np.arange(len(top))
    class_tokens, class_words = np.zeros(N_CLASSES), np.zeros(N_CLASSES)
    for kind, n_tokens, n_words in counts.groupBy("class").agg(F.sum("uses"), F.count("*")).collect():
        class_tokens[kind], class_words[kind] = n_tokens, n_words
    total, distinct = int(class_tokens.sum()), int(class_words.sum())
    np.subtract.at(class_tokens, classes[top], uses[top])
    np.subtract.at(class_words, classes[top], 1)
    class_tokens[single[top]], class_words[single[top]] = uses[top], 1
    return Vocabulary(total, distinct, words, uses, single, class_tokens, class_words)


def train_cell(texts: DataFrame, vocabulary: Vocabulary) -> Cell:
    """A network fitted to all training texts (`body`)."""
    spark = texts.sparkSession
    cell = new_cell(vocabulary.class_tokens, WIDTH)
    if not vocabulary.tokens:
        return cell
    known = spark.sparkContext.broadcast(vocabulary)
    passes = max(1.0, LEAST_TOKENS / vocabulary.tokens)
    repeats, share = max(1, round(passes / ROUNDS)), min(1.0, passes / ROUNDS)
    numbers = Learner(cell, END_CLASS).numbers()
    place = F.pmod(F.xxhash64("body"), F.lit(1_000_000)) / 1_000_000
    for step in range(ROUNDS):
        rate = RATE * min(1.0, 2 * (1 - step / ROUNDS))
        # The shares of all rounds follow each other around a circle, so that together they hold every text.
        mine = texts.where(F.pmod(place - step * share, F.lit(1.0)) < share) if share < 1 else texts
        _, numbers = learn_round(mine, known, numbers, rate, repeats)
    return Learner(cell, END_CLASS, numbers).cell


def learn_round(texts: DataFrame, known: Broadcast, numbers: np.ndarray, rate: float, repeats: int) -> tuple[int, np.ndarray]:
    """Tokens read, and the learner's numbers averaged over all tasks by tokens."""
    start = texts.sparkSession.sparkContext.broadcast(numbers)
    learnt = texts.select("body").mapInArrow(_learner(known, start, rate, repeats), "tokens long, numbers binary")
    sums = learnt.repartition(16).mapInArrow(_add_up, "tokens long, numbers binary").collect()
    start.destroy()
    tokens = sum(r["tokens"] for r in sums)
    return tokens, sum(np.frombuffer(r["numbers"]) for r in sums) / tokens if tokens else numbers


def _learner(known: Broadcast, start: Broadcast, rate: float, repeats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Learns from all texts of a task; gives their tokens, and the learner's
    numbers times these."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        learner = Learner(new_cell(vocabulary.class_tokens, WIDTH), END_CLASS, start.value)
        held, size, total = [], 0, 0
        for batch in batches:
            for words, endings, _ in tokens_of(batch.column(0)):
                held.append(vocabulary.classes(vocabulary.find(words), endings).astype(np.int16))
                size += len(words)
                if size >= HELD_TOKENS:
                    _read(learner, held, rate, repeats)
                    held, size, total = [], 0, total + size
        if total := total + size:
            _read(learner, held, rate, repeats)
            yield _weighted(total, learner.numbers() * total)

    return learn


def _read(learner: Learner, held: list[np.ndarray], rate: float, repeats: int) -> None:
    if held:
        stream = np.concatenate(held).astype(np.int64)
        for _ in range(repeats):
            learner.learn(stream, rate)


def _weighted(tokens: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([tokens], pa.int64()), pa.array([numbers.tobytes()], pa.binary())], names=["tokens", "numbers"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens, numbers = 0, 0.0
    for batch in batches:
        for n, some in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            tokens, numbers = tokens + n, numbers + np.frombuffer(some)
    if tokens:
        yield _weighted(tokens, numbers)


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text; learn from the rows where `training` is true.

    Tokens are words (A-Z in lower case) and one end token per text. Returns
    `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 probability by smoothed counts alone)
    and `score` (log10 probability under the model). A null, empty or blank
    text is its end token. One row per input row; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"), F.coalesce(training, F.lit(False)).alias("training"))
    learnt = texts.where("training")
    counts = stored(count_tokens(learnt), "token-counts")
    vocabulary = read_vocabulary(counts)
    cell = train_cell(learnt, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, cell))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cell = shared.value
        row = TaskContext.get().partitionId() << 36
        logs = np.log10(vocabulary.counts + 0.5)
        # What a class spends on its members' counts; single words have no share.
        spent = np.log10(vocabulary.class_tokens + 0.5 * (vocabulary.class_words + 1))
        spent[:SINGLE_WORDS] = spent[END_CLASS] = 0
        for batch in batches:
            done = 0
            parts = []
            for words, endings, first in tokens_of(batch.column(1)):
                places = vocabulary.find(words)
                classes = vocabulary.classes(places, endings)
                known = places >= 0
                counted = np.where(known, logs[places] if len(logs) else 0.0, 0.0)
                alone = (classes < SINGLE_WORDS) | (classes == END_CLASS)
                inside = np.where(alone, 0.0, counted) - spent[classes]
                sums = [np.add.reduceat(x, first[:-1]) for x in (known.astype(np.int64), counted, inside)]
                rare = np.flatnonzero(~known)
                parts.append((*sums, classes, np.diff(first), words[rare], np.diff(np.searchsorted(rare, first))))
            if not parts:
                continue
            known, counted, inside, classes, lengths, rare, n_rare = map(np.concatenate, zip(*parts, strict=True))
            modelled = score_texts(cell, classes, np.append(0, np.cumsum(lengths))) / np.log(10)
            done = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + done)), batch.column(0), batch.column(2), pa.array(lengths), pa.array(known),
                    pa.array(counted), pa.array(inside + modelled),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)).astype(np.int32)), pa.array(rare.view(np.int64))),
                ],
                names=["row", "doc_id", "training", "n_tokens", "n_frequent", "counted", "modelled", "rare"],
            )
            row += done

    columns = "row long, doc_id long, training boolean, n_tokens long, n_frequent long, counted double, modelled double, rare array<long>"
    scored = stored(texts.select("doc_id", "body", "training").mapInArrow(score, columns), "document-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "uses"), "word", "left")
    sums = rare.groupBy("row").agg(F.count("uses").alias("met"), F.sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.5)).alias("rare_counted"))
    spent = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    rest = F.coalesce("rare_counted", F.lit(0.0))
    return scored.drop("rare").join(sums, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + rest - F.col("n_tokens") * spent).alias("base_score"),
        (F.col("modelled") + rest).alias("score"),
    )
