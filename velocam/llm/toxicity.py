"""Toxicity scores from boosted trees over a few dense features.

Lexicons of abusive words and word beginnings are learnt from labelled texts,
so they cover any language that the labels do. Each text becomes a short row of
rates: lexicon hits, hits close to a second-person word, capitals, punctuation
and disguised spellings. Gradient-boosted trees rank the texts, and an isotonic
fit on rows that neither the lexicons nor the trees saw turns ranks into
probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocam.llm.jaccard_join import shingle_sets
from velocam.llm.tables import stored

# Labelled texts that a model is fitted on, at most.
MAX_TRAINING_ROWS = 20_000
LEXICON_SIZE = 1_000
# Letters that make a word beginning.
STEM = 5
# Words of address in the corpus's languages: English, German, French, Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
# Digits and signs that stand in for letters.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")

FEATURES = [
    "word_rate", "word_hits", "word_weight", "stem_rate", "stem_hits", "near_you", "disguised_hits", "disguise_rate",
    "capital_rate", "shouted_rate", "exclamation_rate", "punctuation_rate", "stretched_rate", "log_words",
]

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][\w@$!|*]*[\d@$!|*][\w@$!|*]*[^\W\d_]")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")


@dataclass(frozen=True)
class Lexicon:
    """Weights of words and of word beginnings that mark toxic texts."""

    words: dict[str, float]
    stems: dict[str, float]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def distinct_texts(labelled: DataFrame) -> DataFrame:
    """One labelled text (`doc_id`, `body`, `label`) for each group of near
    copies: those with the same smallest three-word hash. A much-copied text
    would otherwise put all its words into a lexicon. Blank texts are left out."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [int(s[0].view("i8")) if len(s) else None for s in shingle_sets(batch.column(1), 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], names=["doc_id", "body", "label", "origin"])

    marked = labelled.mapInArrow(mark, "doc_id long, body string, label int, origin long")
    first = F.min_by(F.struct("doc_id", "body"), "doc_id").alias("text")
    return marked.where("origin is not null").groupBy("origin", "label").agg(first).select("text.*", "label")


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms that stand in many more toxic than clean texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = {(kind, label): Counter() for kind in ("words", "stems") for label in (0, 1)}
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(_WORD.findall(text.as_py().lower()))
                uses["words", label].update(words)
                uses["stems", label].update({w[:STEM] for w in words if len(w) >= STEM})
        for (kind, label), terms in uses.items():
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * n, pa.string()), pa.array(list(terms), pa.string()), pa.array([label] * n, pa.int32()), pa.array(terms.values(), pa.int64())],
                names=["kind", "term", "label", "uses"],
            )

    totals = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    uses = labelled.select("body", "label").mapInArrow(count, "kind string, term string, label int, uses long")
    counts = uses.groupBy("kind", "term").agg(F.sum(F.col("uses") * F.col("label")).alias("bad"), F.sum(F.col("uses") * (1 - F.col("label"))).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    marked = stored(counts.withColumn("weight", weight).where("bad >= 3 and weight >= 1.5"), "toxicity-terms")
    found: dict[str, dict[str, float]] = {}
    for kind in ("words", "stems"):
        best = marked.where(F.col("kind") == kind).orderBy(F.desc(F.col("bad") * F.col("weight")), "term").limit(LEXICON_SIZE)
        found[kind] = {r["term"]: r["weight"] for r in best.collect()}
    return Lexicon(found["words"], found["stems"])


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """The feature values of one text, in the order of FEATURES."""
    words = _WORD.findall(text.lower())
    n, length = max(1, len(words)), max(1, len(text))
    hits = [i for i, w in enumerate(words) if w in lexicon.words]
    stems = sum(w[:STEM] in lexicon.stems for w in words)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5) : i + 6]) for i in hits)
    disguised = _DISGUISED.findall(text)
    plain = [w.lower().translate(DISGUISES).replace("*", "") for w in disguised]
    capitals = sum(map(str.isupper, text))
    return [
        len(hits) / n,
        math.log1p(len(hits)),
        sum(lexicon.words[words[i]] for i in hits) / n,
        stems / n,
        math.log1p(stems),
        near / n,
        math.log1p(sum(w in lexicon.words or w[:STEM] in lexicon.stems for w in plain)),
        len(disguised) / n,
        capitals / length,
        sum(w.isupper() and len(w) > 2 for w in text.split()) / n if capitals * 20 > length else 0.0,
        text.count("!") / n,
        sum(map(text.count, ".,;:?!")) / length,
        len(_STRETCHED.findall(text)) / n,
        math.log1p(len(words)),
    ]


def add_features(docs: DataFrame, lexicon: Lexicon, id_col: str, text_col: str) -> DataFrame:
    """`doc_id` and the features of every whole text; a null text is empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py() or "", lexicon) for text in batch.column(1)]
            columns = zip(*rows, strict=True) if rows else [[] for _ in FEATURES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.float64()) for c in columns)], names=["doc_id", *FEATURES])

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(describe, schema)


def _fold(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column), F.lit("fold")), F.lit(parts))


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on texts with a 0/1 label (`doc_id`, `body`, `label`).

    Rows without text or label are left out, and near copies count once. Beyond `max_rows` a sample by id
    hash is taken. Three rows in ten serve for calibration only. With labels of
    one kind only, the model gives every text their smoothed rate.
    """
    known = labelled.where("body is not null and label in (0, 1)").select("doc_id", "body", F.col("label").cast("int"))
    total = known.count()
    if total > max_rows:
        known = known.where(_fold("doc_id", 1_000_000) < int(1_000_000 * max_rows / total))
    known = stored(distinct_texts(known), "toxicity-training")
    size, toxic = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rate = (toxic + 0.5) / (size + 1)
    fitting, checking = known.where(_fold("doc_id", 10) >= 3), known.where(_fold("doc_id", 10) < 3)
    kinds = {tuple(r) for r in known.select(_fold("doc_id", 10) < 3, "label").distinct().collect()}
    if len(kinds) < 4:
        return ToxicityModel(Lexicon({}, {}), None, None, rate)
    lexicon = learn_lexicon(fitting)
    rows = known.join(add_features(known, lexicon, "doc_id", "body"), "doc_id").drop("body")
    rows = stored(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.coalesce(4)).select("doc_id", "label", "features"), "toxicity-features")
    trees = GBTClassifier(maxIter=25, maxDepth=3, stepSize=0.2, maxBins=64, seed=7).fit(rows.where(_fold("doc_id", 10) >= 3))
    ranked = _ranked(trees, rows.where(_fold("doc_id", 10) < 3))
    calibration = IsotonicRegression(featuresCol="rank", labelCol="label", predictionCol="score").fit(ranked)
    return ToxicityModel(lexicon, trees, calibration, rate)


def _ranked(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("rank", vector_to_array("probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `score`, the probability that a reader calls the text toxic.
    One row per input row, empty and null texts too; no other column is read."""
    if model.trees is None:
        return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lit(model.base_rate).alias("score"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(add_features(docs, model.lexicon, id_col, text_col))
    scored = model.calibration.transform(_ranked(model.trees, rows))
    return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
