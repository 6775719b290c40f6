"""Corpus operators on small tables against brute force and round trips. All
texts, pages and labels here are made up for the tests."""

import collections
import os
import random
import re
import textwrap
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from velocam.llm import decontamination, embedding_codes, jaccard_join, language_model, licenses, merge_replay, page_wrappers, sharding, token_files, toxicity
from velocam.session import scratch_path

DOCS = "doc_id long, text string, component string, label int"
ODD = [None, "", " \n\t ", "one", "One", "two words", "x" * 30_000, "é ß 漢字 \U0001f600", "a  b\n\n c ", "same same same same"]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts):
    """Documents with columns that share names with those operators add."""
    return spark.createDataFrame([(i, t, "mine", 7) for i, t in enumerate(texts)], DOCS)


def random_texts(seed, n=120):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 9, 12, 21, 60, 240, 700]))) for _ in range(n)]
    for text in list(texts):
        for _ in range(rng.choice([0, 0, 1, 4])):
            copy = text.split()
            for _ in range(rng.choice([0, 1, len(copy) // 60 + 1])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    return texts


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, words, percent):
    texts = ODD + random_texts(words)
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar(table(spark, texts), words=words, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert max(collections.Counter(root).values()) > 2


def test_shards_are_even_and_maps_change_little(spark):
    docs = table(spark, ODD + random_texts(1))
    placed = sharding.with_slots(docs)
    sizes = sharding.slot_sizes(placed)
    path = scratch_path(spark, "map")
    sharding.save_map(spark, sharding.plan_slots(sizes, 4), path)
    first = sharding.load_map(spark, path)
    rows = sharding.assign_shards(placed, first).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = sharding.rebalance(first, sizes, 5)
    loads = collections.Counter()
    for slot, shard in enumerate(grown.shards):
        loads[shard] += sizes.get(slot, 0)
    assert grown.version == 2 and set(loads) == set(range(5))
    assert sum(sizes.get(s, 0) for s in range(sharding.SLOTS) if grown.shards[s] != first.shards[s]) < 0.5 * sum(sizes.values())


def test_token_files_hold_the_tokenizers_ids(spark):
    texts = ODD + ["don't 123!? we'll", "İstanbul ΣΑΣ", "a\x1cb <|endoftext|>"]
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(table(spark, texts), path, folder("word_bpe_49k.json"), end_id=2)
    files = token_files.read_tokens(spark, path)
    tokenizer = Tokenizer.from_file(folder("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    wanted = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert {r.doc_id: list(r.tokens) for r in files.collect()} == wanted
    assert [r.doc_id for r in token_files.read_tokens(spark, path, 3, 4).orderBy("doc_id").collect()] == [3, 4]
    at = 0
    for r in token_files.with_starts(token_files.token_checksums(files), files).orderBy("doc_id").collect():
        assert (r.start, r.ids_crc32) == (at, zlib.crc32(np.array(wanted[r.doc_id], "<u4").tobytes()))
        at += r.n_tokens


def test_merge_replay_equals_tiktoken_and_decodes(spark):
    path = folder("byte_bpe_multi_50k.tiktoken")
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("ab \n'slétÑ1.", k=50)) for _ in range(200)]
    known = tiktoken.Encoding("own", pat_str=merge_replay.PATTERN.pattern, mergeable_ranks=merge_replay.read_ranks(path), special_tokens={})
    encoded = merge_replay.encode_texts(table(spark, texts), path)
    assert {r.doc_id: list(r.ids) for r in encoded.collect()} == {i: known.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.content).decode() for r in merge_replay.decode_ids(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(5, 80))
        if i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(["zounder", "zoundest", "wretchling"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, body string, label int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"))
    scores = toxicity.score_toxicity(docs.where("doc_id >= 400"), model, text_col="body").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in scores) >= 190
    odd = toxicity.score_toxicity(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    single = toxicity.fit_toxicity(docs.where("label = 0"))
    assert toxicity.score_toxicity(docs, single, text_col="body").first().score < 0.01


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 32))
    vectors = np.concatenate([base, base[:60] + rng.normal(size=(60, 32)) * 0.08, base[:5]])
    rows = [(i, v.tolist(), i % 3 % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [], 1), (904, vectors[0].tolist(), None)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    links = ((unit @ unit.T >= 0.98) & (labels[:, None] == labels)).sum(axis=1) - 1
    got = {r.vec_id: r for r in embedding_codes.link_embeddings(docs).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert links.sum() > 40 and (found <= links).all() and found.sum() >= 0.9 * links.sum()


def test_articles_without_page_furniture(spark):
    page = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie notice">We use
    cookies</div><{0}><h1>Head {1}</h1><p>Fish &amp; <b>chi</b>ps  {1}<p>More {1}<p>Read our rules</{0}><div id=comments><p>First!</div><footer>c</footer>"""
    rows = [(i, f"http://{kind}.example/{i}", page.format(kind, i)) for i, kind in enumerate(["article"] * 7 + ["div"] * 7)]
    rows += [(90, None, None), (91, "x", ""), (92, "x", "<p>cut <b")]
    got = {r.page_id: r.text for r in page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: got[i] for i in (90, 91, 92)} == {90: "", 91: "", 92: "cut"}
    assert all(got[i].startswith(f"Head {i} Fish & chips {i} More {i}") and "First" not in got[i] and "cookies" not in got[i] for i in range(14))


def articles(spark, pages):
    """Extracted texts of pages, given as (host, html)."""
    rows = [(i, f"http://{host}.example/{i}", page) for i, (host, page) in enumerate(pages)]
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_articles_without_article_elements(spark):
    page = "<body><div class=k1>Varied {0} teaser {0} text</div><div class=k2><h1>Head {0}</h1><p>Body {0} of the text, long enough.<p>And {0} more of it.</div><div class=k3>Seen {0}</div>"
    for n in (1, 2, 9):
        wanted = [f"Head {i} Body {i} of the text, long enough. And {i} more of it." for i in range(n)]
        assert articles(spark, [("a", page.format(i)) for i in range(n)]) == wanted


def test_articles_keep_text_that_other_pages_share(spark):
    page = "<body><div class=ad>Buy {0}</div><div class=k>Offer {0}</div><article><h1>Weather report</h1><p>It rains all day, and all night too.</article>"
    for n in (1, 4, 5, 9):
        assert articles(spark, [("a", page.format(i)) for i in range(n)]) == ["Weather report It rains all day, and all night too."] * n


def test_articles_inside_elements_named_like_furniture(spark):
    text = "<h1>Head</h1><p>Some text of the page that is long enough.</p><h2 id='related-work'>Related work</h2><section id='search'><p>Search trees.</p></section>"
    wanted = "Head Some text of the page that is long enough. Related work Search trees."
    comments = "<div id=comments><article class=comment>First!</article></div>"
    pages = [f"<body><div class='page with-sidebar'><article>{text}</article>{comments}</div>", f"<body><form><nav>Menu</nav><main>{text}</main></form>"]
    assert articles(spark, [(f"h{i}", page) for i, page in enumerate(pages)]) == [wanted] * 2
    assert articles(spark, [("a", "<body><div class='page with-sidebar'><h1>Head</h1><p>Some text.</p></div>")]) == ["Head Some text."]


def test_encoding_does_not_hold_all_words_of_a_batch():
    table = merge_replay.merge_table(os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken")
    texts = ["a few common words of one long text " * 60 for _ in range(1000)]
    encoder = merge_replay.CorpusEncoder(table)
    tracemalloc.start()
    try:
        encoder.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * sum(map(len, texts))


def test_benchmark_passages_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion"
    texts = ["x " + item.upper() + " y", "so " + item.replace("brown", "brwn").replace("seven", "sevens") + " ok", item[:30], None, "", "clean text"]
    items = spark.createDataFrame([(5, item), (6, None), (7, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_contamination(table(spark, texts), items).collect()}
    assert found == {(0, 5): 0, (1, 5): 2}
    assert decontamination.find_contamination(table(spark, texts), items.where("item_id > 5")).count() == 0


def test_benchmark_search_starts_no_second_kind_of_worker(spark):
    folder = scratch_path(spark, "test-search")
    table(spark, ["some words"]).write.parquet(f"{folder}/docs")
    spark.createDataFrame([(1, "some words")], "item_id long, text string").write.parquet(f"{folder}/items")
    found = decontamination.find_contamination(spark.read.parquet(f"{folder}/docs"), spark.read.parquet(f"{folder}/items"))
    assert "PythonRDD" not in found._jdf.rdd().toDebugString()


def test_licenses_in_other_spellings(spark):
    mit = max((text for name, text in licenses.LICENSES if name == "MIT"), key=len)
    texts = ["(C) 2020 Someone\n" + mit.upper(), "a\nLicensed under the apache LICENCE, v2.0\nb", None, "", "no license here"]
    found = licenses.scan_licenses(table(spark, texts), licenses.license_digests(spark)).collect()
    assert {(r.doc_id, r.license_id, r.scope, r.places) for r in found} == {(0, "MIT", "text", 1), (1, "Apache-2.0", "line", 1)}


def test_licenses_with_other_line_breaks(spark):
    mit = max((text for name, text in licenses.LICENSES if name == "MIT"), key=len)
    line = " ".join(mit.split())
    texts = ["Copyright (c) 2020 Someone " + line, *("Copyright 2020 Someone\n\n" + textwrap.fill(line, n) for n in (30, 72, 79, 200))]
    texts.append(re.sub("AUTHORS OR\\s+COPYRIGHT", "AUTHORS OR\nCOPYRIGHT", texts[3]))
    found = licenses.scan_licenses(table(spark, texts), licenses.license_digests(spark)).collect()
    assert {(r.doc_id, r.license_id, r.scope, r.places) for r in found} == {(i, "MIT", "text", 1) for i in range(len(texts))}


def test_complete_licenses_and_wrapped_headers(spark):
    known = licenses.known_texts()
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"} <= {n for n, t in known if len(t) > 1000}
    texts = [wrapped for _, text in known for wrapped in (text, " ".join(text.split()), textwrap.fill(" ".join(text.split()), 50))]
    found = licenses.scan_licenses(table(spark, texts), licenses.license_digests(spark)).collect()
    assert {(r.doc_id, r.license_id, r.scope, r.places) for r in found} == {(i, known[i // 3][0], "text", 1) for i in range(len(texts))}
    notices = [(name, textwrap.indent(textwrap.fill(" ".join(text.split()), 60), "# ")) for name, text in licenses.LICENSES]
    texts = [f"# Copyright 2020 Someone\n#\n{notice}\n\nimport this\n{notice}\nend" for _, notice in notices] + [notices[0][1] + " or not"]
    found = licenses.scan_licenses(table(spark, texts), licenses.license_digests(spark)).collect()
    assert {(r.doc_id, r.license_id, r.scope, r.places) for r in found} == {(i, name, "line", 2) for i, (name, _) in enumerate(notices)}


def test_licenses_with_wide_gaps(spark):
    mit = max((text for name, text in licenses.LICENSES if name == "MIT"), key=len)
    texts = [("\n" * 9 + " " * 90).join(mit.split()), "a\nReleased" + " " * 50_000 + "under the MIT License.\nb"]
    found = licenses.scan_licenses(table(spark, texts), licenses.license_digests(spark, licenses.LICENSES)).collect()
    assert {(r.doc_id, r.license_id, r.scope, r.places) for r in found} == {(0, "MIT", "text", 1), (1, "MIT", "line", 1)}


def test_language_model_counts_and_beats_them(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)
    rng = random.Random(6)
    texts = ODD + [" ".join(rng.choice(["the cat sat", "on a mat", f"w{rng.randrange(99)}"]) for _ in range(60)) for _ in range(150)]
    got = {r.doc_id: r for r in language_model.score_documents(table(spark, texts), F.col("doc_id") % 5 != 1).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert got[i].base_score == pytest.approx(base) and (got[i].n_tokens, got[i].n_known) == (len(t), sum(w in counts for w in t))
    held_out = [r for i, r in got.items() if i % 5 == 1 and i >= len(ODD)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_learns_from_all_training_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST_TOKENS", 1)
    read, learn = [], language_model.learn_round

    def counted(*given):
        tokens, numbers = learn(*given)
        read.append(tokens)
        return tokens, numbers

    monkeypatch.setattr(language_model, "learn_round", counted)
    texts = spark.range(6000).selectExpr("concat('text ', id, repeat(' of many words', 200)) AS body")
    vocabulary = language_model.read_vocabulary(language_model.count_tokens(texts))
    language_model.train_cell(texts, vocabulary)
    assert sum(read) == vocabulary.tokens == 6000 * 603 and min(read) > 0


def test_filters_tell_rows_with_one_id_apart(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion"
    copy = "one two three four five six seven eight nine ten"
    rows = [(1, copy), (1, copy), (None, copy), (None, copy), (2, item), (2, "clean text"), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tables = scratch_path(spark, "tables")
    spark.createDataFrame([(5, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, docs, tables)
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter([(1, copy), *rows[4:]])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(rows[:4] + rows[5:])


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("false")
    ranks = folder("byte_bpe_multi_50k.tiktoken")
    assert jaccard_join.link_similar(docs).count() == 0
    assert merge_replay.round_trip(docs, ranks).count() == 0
    assert language_model.score_documents(docs, F.lit(True)).count() == 0
    assert licenses.scan_licenses(docs, licenses.license_digests(spark)).count() == 0
    placed = sharding.with_slots(docs)
    assert sharding.assign_shards(placed, sharding.plan_slots(sharding.slot_sizes(placed), 3)).count() == 0
    assert embedding_codes.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert page_wrappers.extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
