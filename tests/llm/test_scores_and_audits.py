"""Filter audit, quality scores and ranked search against brute force. All texts
and labels here are made up for the tests."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocam.llm import filter_audit, kernel_quality, ranked_search

DOCS = "doc_id long, text string, source string, mask int, possible boolean, score double"


def table(spark, rows):
    """Documents (id, text, source) with columns named like those that operators add."""
    return spark.createDataFrame([(*r, 7, True, 0.5) for r in rows], DOCS)


def prose(rng, n, words):
    return " ".join(rng.choices(words, k=n))


def mixed_documents(seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.choice([1, 3, 6]))) for _ in range(500)]
    texts = [None, "", " \n\t", "A", "a|b", "x" * 40_000, "漢字 \U0001f600 漢字", "same " * 300, "#"]
    texts += [prose(rng, rng.choice([5, 150, 199, 200, 201, 400]), words) for _ in range(60)]
    texts += [t.upper() for t in texts[-9:]] + rng.choices(texts, k=50) + [texts[-1]] * 40
    rows = [(i, t, rng.choice(["web", "", None])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
    }
    return {name for name, failed in checks.items() if failed}


def test_filter_audit_matches_a_replay_of_every_order(spark):
    rows = mixed_documents()
    labels = [(i, i % 2, int(i % 3 == 0)) for i, _, _ in rows[::2]]
    marks = {i: (good, toxic) for i, good, toxic in labels}
    expected, by_filter, seen = Counter(), Counter(), set()
    for doc_id, text, part in sorted(rows, key=lambda r: r[0]):
        failed = failures(text or "") | ({"E"} if (text or "") in seen else set())
        seen.add(text or "")
        good, toxic = marks.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            removed = False
            for step, name in enumerate(order, 1):
                at = (part or "", order, step)
                now = name in failed and not removed
                expected[*at, "redundant"] += name in failed and removed
                removed = removed or now
                by_filter[part or "", name] += now
                for what, n in [("kept", not removed), ("removed", now), ("unique_fails", failed == {name}), ("good_lost", now * good), ("toxic_lost", now * toxic)]:
                    expected[*at, what] += n
    found = filter_audit.audit_filters(table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == 2 * 120 * 5
    for r in found:
        for what in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[what] == expected[r.part, r.filter_order, r.step, what]
        assert r.shapley == by_filter[r.part, r.filter_order[r.step - 1]]


def test_repeats_go_by_id_and_rows_of_one_id_are_no_repeats(spark):
    rows = [(5, "x", "s"), (5, "x", "s"), (5, "y", "s"), (3, "y", "s"), (None, "x", "s"), (9, None, "s"), (8, "", "s")]
    masks = filter_audit.failure_masks(table(spark, rows)).where(F.col("mask") >= filter_audit.REPEATED)
    assert sorted(r.doc_id for r in masks.collect()) == [5, 9]


def test_filter_audit_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(table(spark, []), labels).isEmpty()


def quality_rows(seed=5, n=600):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.choice([3, 5, 8]))) for _ in range(800)]
    rows, labels = [], []
    for i in range(n):
        text = prose(rng, rng.choice([40, 90, 300]), words).capitalize() + "."
        if bad := i % 4 == 0:
            text = rng.choice([text.upper(), text.replace(" ", " | "), " ".join(text.split()[:3] * 40)])
        rows.append((i, text, "s"))
        labels.append((i, int(not bad)))
    return rows, labels


def test_quality_scores_part_held_out_texts(spark):
    rows, labels = quality_rows()
    odd = [(10_000, None, "s"), (10_001, "", "s"), (10_002, " \n", "s"), (10_003, "z" * 50_000, "s"), (7, "again", "s"), (None, "no id", "s")]
    marks = spark.createDataFrame([*labels, (10_001, None), (10_002, 5)], "doc_id long, quality int")
    found = kernel_quality.rate_quality(table(spark, rows + odd), marks, F.col("doc_id") % 3 != 0).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in found)
    known = dict(labels)
    held_out = [(known[r.doc_id], r.score >= 0.5) for r in found if r.doc_id in known and r.doc_id % 3 == 0]
    assert sum(bool(label) == said for label, said in held_out) >= 0.95 * len(held_out)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_quality_without_both_labels_is_their_rate(spark, labels):
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    found = kernel_quality.rate_quality(table(spark, [(1, "a", "s"), (2, None, "s")]), marks, F.lit(True)).collect()
    assert {r.score for r in found} == {(len(labels) + 0.5) / (len(labels) + 1)}


def test_kernel_features_approach_the_gaussian_kernel(spark):
    rows = spark.createDataFrame([([float((i * k) % 7) for k in range(1, 12)],) for i in range(40)], "stats array<double>")
    waves = kernel_quality.draw_waves(rows, 20_000, 3.0, seed=1)
    stats = np.array([r.stats for r in rows.collect()])
    features = waves.features(stats)[:, :-1]
    scaled = (stats - waves.centre) / waves.scale / 3.0
    exact = np.exp(-((scaled[:, None] - scaled[None]) ** 2).sum(-1) / 2)
    assert np.abs(features @ features.T - exact).max() < 0.05


def brute_search(rows, queries, top):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})

    def terms(text):
        return [x.translate(lower) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    uses = {i: Counter(terms(text)) for i, text, _ in rows if terms(text)}
    total = sum(sum(c.values()) for c in uses.values())
    found = set()
    for item_id, text in queries:
        scores = Counter()
        for term in terms(text):
            holding = sum(term in c for c in uses.values())
            weight = math.floor(1000 * math.log((2 * len(uses) + 2) / (2 * holding + 1)))
            for i, c in uses.items():
                m = 25 + 75 * sum(c.values()) * len(uses) // total
                scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s)[:top]
        found |= {(item_id, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("slice_size", [7, 8192])
def test_ranked_search_matches_brute_force(spark, monkeypatch, slice_size):
    monkeypatch.setattr(ranked_search, "SLICE_DOCUMENTS", slice_size)
    rng = random.Random(9)
    rows = mixed_documents(seed=4)
    vocabulary = [w for _, text, _ in rows for w in (text or "").split()[:5]]
    queries = [(i, prose(rng, rng.choice([1, 4, 12]), vocabulary)) for i in range(25)]
    queries += [(90, None), (91, "?!"), (92, "neverseen"), (93, "same same same"), (94, "漢字")]
    found = ranked_search.search_documents(table(spark, rows), spark.createDataFrame([*queries, queries[0]], "item_id long, text string"), top=10)
    got = [tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_search(rows, queries, 10)


def test_ranked_search_of_odd_tables(spark):
    queries = spark.createDataFrame([(1, "apple")], "item_id long, text string")
    assert ranked_search.search_documents(table(spark, []), queries).isEmpty()
    assert ranked_search.search_documents(table(spark, [(1, "apple", "s")]), queries.where("false")).isEmpty()
    rows = [(None, "apple pie", "s"), (4, "apple pie", "s"), (4, "apple pie", "s"), (5, "pear pie", "s"), (6, "plum", "s"), (7, "fig", "s"), (8, "nut", "s")]
    assert [r.doc_id for r in ranked_search.search_documents(table(spark, rows), queries).orderBy("rank").collect()] == [4, 4, None]
