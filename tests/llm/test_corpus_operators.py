"""Each corpus operator against a plain Python version, on texts made up here.

The rows include nulls, empty and long texts, ties, repeated rows and columns
whose names clash with those of the results.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snaplake.llm import (
    benchmark_overlap,
    class_language_model,
    near_copies,
    perplexity_filter,
    quality_model,
    repeated_passages,
    source_mix,
    token_counts,
    toxicity_model,
    url_filter,
)
from snaplake.llm.components import components
from snaplake.llm.sketches import sketch
from snaplake.llm.words import find_words

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score double, n_removed long"


def prose(rng: random.Random, count: int) -> list[str]:
    """Made-up words in sentences."""
    parts = ["ta", "lo", "mi", "ren", "sa", "ku", "é", "dor", "vi", "na"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]
    return [w.capitalize() + "." if rng.random() < 0.1 else w for w in words]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    base = [prose(rng, rng.choice([3, 40, 200])) for _ in range(30)]
    out: dict[int, str | None] = {i: " ".join(w) for i, w in enumerate(base)}
    for i in range(30, 90):  # copies with some words changed, chained from copy to copy
        words = list(base[i % 30]) if i < 60 else WORD.findall(out[i - 30])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["xx", "YY", "z z"])
        out[i] = "\n".join(words)
    passage = " ".join(base[1][:30] if len(base[1]) > 30 else prose(rng, 30))
    for i in range(90, 100):
        out[i] = f"  {' '.join(prose(rng, 20))}\t{passage}\r\n{' '.join(prose(rng, 20))} "
    return out | {100: None, 101: "", 102: " \t\n", 103: "on " * 3000, 104: "on " * 40, 105: "x" * 300_000,
                  106: "one two", 107: "One TWO", 108: "one"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, -1, -1.0, -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_words_touch_across_texts_and_blocks():
    long = "a" * 600_000
    words = find_words(pa.array(["ab", "c d", None, "", long + "b", long + "c", " ab"]))
    assert words.counts.tolist() == [1, 2, 0, 0, 1, 1, 1]
    hashes = words.hashes()
    assert len(set(hashes.tolist())) == 5 and hashes[0] == hashes[-1]


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(0)
    for size in (3, 50, 2000):
        common, a, b = (rng.integers(0, 1 << 52, n, np.uint64) for n in (size * 4, size, size))
        elements = np.concatenate([common, a, common, b])
        bins = sketch(elements, np.array([0, size * 5, size * 10]), 1200)
        assert (bins != ~np.uint64(0)).all()
        assert abs((bins[0] == bins[1]).mean() - 4 / 6) < 0.08


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies(spark, documents, texts, empty, width):
    sets = {}
    for i, text in texts.items():
        w = lower(text)
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_copies.near_copies(documents, width).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_copies.near_copies(empty).count() == 0


def test_large_buckets_are_compared_in_blocks(documents, monkeypatch):
    whole = {tuple(r) for r in near_copies.near_copies(documents).collect()}
    monkeypatch.setattr(near_copies, "BLOCK", 2)
    assert {tuple(r) for r in near_copies.near_copies(documents).collect()} == whole


def test_repeated_passages(spark, documents, texts, empty):
    first, expected = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(gone), [w for k, w in enumerate(words) if k not in gone])
    rows = repeated_passages.remove_repeats(documents).collect()
    assert {r["doc_id"]: (r["n_removed"], WORD.findall(r["text"])) for r in rows} == expected
    assert sum(n for n, _ in expected.values()) > 1000
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in rows if not r["n_removed"])
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_windows_reach_their_bucket_however_many_there_are():
    rng = random.Random(5)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(20), "text": [" ".join(prose(rng, 300)) for _ in range(20)]})

    def dealt(part: pa.RecordBatch, buckets: int) -> dict[int, int]:
        return {h: row["bucket"] for out in repeated_passages.window_blocks(np.ones(buckets, int))(iter([part]))
                for row in out.to_pylist()
                for h in np.cumsum(repeated_passages._unpack(row["hashes"], row["windows"])).tolist()}

    many = dealt(batch, 1 << 18)
    assert many.keys() == dealt(batch, 1).keys()
    assert max(many.values()) >= 1 << 16
    assert dealt(batch.slice(7, 1), 1 << 18).items() <= many.items()


def test_a_bucket_confirms_the_same_in_any_number_of_ranges():
    rng = random.Random(8)
    passages = [" ".join(prose(rng, 30)) for _ in range(5)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(60), "text": [
        f"{' '.join(prose(rng, 50))} own{i} {rng.choice(passages)} own{i}" for i in range(60)]})
    rows = [row for i in (0, 30) for out in repeated_passages.window_blocks(np.ones(1, int))(iter([batch.slice(i, 30)]))
            for row in out.to_pylist()]

    def links(most: int) -> tuple[int, list]:
        parts = [repeated_passages._recurring(*w) for w in repeated_passages._ranges(rows, most)]
        found = repeated_passages._links(*(np.concatenate([p[k] for p in parts]) for k in (0, 1)))
        return len(parts), found.to_pylist()

    (one, whole), (many, parted) = links(1 << 30), links(100)
    assert one == 1 and many > 20 and whole == parted and len(whole) > 50


def test_a_passage_in_every_text_does_not_fill_one_bucket(spark):
    rng = random.Random(6)
    passage = " ".join(prose(rng, 40))
    docs = spark.createDataFrame([(i, f"{' '.join(prose(rng, 10))} own{i} {passage}") for i in range(4000)],
                                 "doc_id long, text string").repartition(40)
    parts, groups = repeated_passages.split_buckets(docs, 16)
    blocks = docs.mapInArrow(repeated_passages.window_blocks(parts), repeated_passages._BLOCK_SQL)
    sizes = [r["n"] for r in blocks.groupBy("bucket").agg(F.sum("windows").alias("n")).collect()]
    assert groups and max(sizes) <= 0.2 * sum(sizes)
    removed = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeats(docs).collect()}
    assert removed.pop(0) == 0 and set(removed.values()) == {40}


def test_benchmark_overlaps(spark, documents, texts, empty):
    rng = random.Random(4)
    items = {k: prose(rng, n) for k, n in enumerate([15, 40, 9, 25])}
    changed = list(items[1])
    for k in (3, 9, 16, 22, 29, 35):
        changed[k] = "other"
    planted = {200: items[0], 201: changed, 202: items[2], 203: items[3][:14], 204: items[3][:7]}
    rows = [(i, " ".join([*prose(rng, 30), *w, *prose(rng, 5)]), None, None, 0, 0.0, 0) for i, w in planted.items()]
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(8, None), (9, "short"), (None, "x")],
                                  "item_id long, text string")
    both = documents.union(spark.createDataFrame(rows + rows[:1], SCHEMA))
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlap.benchmark_overlaps(both, bench).collect()}
    assert found == {(200, 0), (201, 1), (202, 2), (203, 3)}
    assert benchmark_overlap.benchmark_overlaps(empty, bench).count() == 0
    assert benchmark_overlap.benchmark_overlaps(both, bench.limit(0)).count() == 0


def test_short_benchmark_items_are_found_with_every_allowed_change(spark):
    rows, expected, items = [], set(), []
    for length in (1, 5, 7, 8, 9, 10, 11, 12):
        words = [f"w{length}x{k}" for k in range(length)]
        items.append((length, " ".join(words)))
        most = length // 5 if length >= 8 else 0
        for changed in itertools.combinations(range(length), most):
            expected.add((len(rows), length))
            rows.append((len(rows), " ".join(["a"] * (len(rows) % 3) + ["-" if k in changed else w for k, w in enumerate(words)])))
        for changed in itertools.combinations(range(length), most + 1):
            rows.append((len(rows), " ".join("-" if k in changed else w for k, w in enumerate(words))))
    found = benchmark_overlap.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_a_large_benchmark_is_not_broadcast_with_its_words(spark, monkeypatch):
    rng = random.Random(5)
    items = [(k, " ".join(prose(rng, n))) for k, n in enumerate([30, 14, 9, 5])]
    rows = [(k, " ".join([*prose(rng, 20 * k), text, *prose(rng, 3)])) for k, text in items]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(benchmark_overlap.benchmark_overlaps(docs, bench).collect())
    assert [(r["doc_id"], r["item_id"]) for r in expected] == [(k, k) for k in range(4)]
    monkeypatch.setattr(benchmark_overlap, "SEEDS", 10)
    monkeypatch.setattr(benchmark_overlap, "written", lambda df, label: df)
    for hashes in (1000, 40):
        monkeypatch.setattr(benchmark_overlap, "HASHES", hashes)
        found = benchmark_overlap.benchmark_overlaps(docs, bench)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "strategy=broadcast" in plan and "Join LeftSemi" in plan and "strategy=merge" in plan
        assert sorted(found.collect()) == expected


def test_mix_meets_every_target(spark, documents, texts, empty):
    rows = source_mix.mix_order(documents).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for i, text in texts.items():
        sizes[f"s{i % 4}" if i % 5 else None] += len(WORD.findall(text or ""))
    for r in rows:
        taken[r["source"]] += r["words"]
        targets[r["source"]] = r["target"]
        assert r["source_size"] == sizes[r["source"]] and r["words"] <= r["size"]
    weights = dict(zip(["s0", "s1", "s2", "s3", None], [3, 1, 2, 3, 1], strict=True))
    budget, free, expected = 1.5 * sum(sizes.values()), set(sizes), {}
    while free:
        level = (budget - sum(expected.values())) / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > 2 * sizes[s]}
        expected |= {s: 2.0 * sizes[s] for s in full} if full else {s: weights[s] * level for s in free}
        free = free - full if full else set()
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 3 for s in sizes)
    placed = sorted((r["at"], r["words"]) for r in rows if r["words"])
    assert all(a + n == b for (a, n), (b, _) in zip(placed, placed[1:]))
    assert source_mix.mix_order(empty).count() == 0


def test_documents_never_played_are_spread_over_slots(spark, monkeypatch):
    largest, running = [], source_mix._running

    def watched(rows, keys, slot, order, value):
        largest.append(rows.groupBy(*keys, slot).count().agg(F.max("count")).first()[0])
        return running(rows, keys, slot, order, value)

    monkeypatch.setattr(source_mix, "_running", watched)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"))
    rows = source_mix.mix_order(docs, share=0.25).collect()
    assert sum(r["words"] for r in rows) == 1500 and sum(r["at"] is None for r in rows) == 2250
    assert largest[1] <= 30


def test_token_counts_equal_the_library(spark, documents, texts, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    odd = ["a<|endoftext|>b <|startoftext|>", "İSTANBUL ΣΑΣ ß", "été", "x　y\x85z", "don't I'LL 12½²", "漢字👩‍👩‍👧"]
    counter = token_counts.TokenCounter(open(path, encoding="utf-8").read())
    assert counter.count_texts(pa.array(odd)).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in odd]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t in texts.items()}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    urls = ["http://bad.com/x", "https://www.alias.com/a/?utm_source=q#f", "http://far.com/", "http://ok.com/y",
            "http://mixed.com/", "HTTP://Sub.Bad.COM/z?q", "no address", None, "http://free.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("ok.com", "/", "allow")], "host string, path string, verdict string")
    links = spark.createDataFrame([("http://alias.com/a", "http://bad.com/x"), ("http://alias.com/a", "http://far.com"),
                                   ("http://mixed.com", "http://ok.com/y"), ("http://mixed.com", "http://sub.bad.com/z?q"),
                                   (None, "http://free.com")], "from_url string, to_url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules, links).collect()}
    assert got == dict(enumerate(["block", "block", "block", "allow", "allow", "block", "allow", "allow", "allow"]))
    assert url_filter.judge_urls(pages.limit(0), rules, links).count() == 0


def test_page_links_and_components(spark):
    html = ['<link rel="canonical" href="/b">', "<meta http-equiv=refresh content='0; url=http://y.org/c'>", None, "<p>canonical"]
    pages = spark.createDataFrame([(f"http://x.org/{k}", h) for k, h in enumerate(html)], "url string, html string")
    assert {tuple(r) for r in url_filter.page_links(pages).collect()} == {
        ("http://x.org/0", "http://x.org/b"), ("http://x.org/1", "http://y.org/c")}
    edges = [(i, i + 1) for i in range(40)] + [(60, 50), (55, 60), (7, 7), (None, 3)]
    got = {tuple(r) for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(55, 50), (60, 50)}


def test_relative_links_pass_a_block_on(spark):
    page = "http://x.org/a/b/c.html?k=1#top"
    targets = ["index.html", "../en/", "?id=2", "./d", "../../../e", "..", "#f", "/g/../h?u=/../", "//y.org/i",
               "go?to=http://z.org/", "https://y.org/j", "mailto:me"]
    html = [f'<link rel="canonical" href="{t}">' for t in targets]
    rows = [(page, h) for h in [*html, f'<base href="/base/">{html[0]}']] + [("http://x.org", html[0])]
    found = [r["to_url"] for r in url_filter.page_links(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()]
    assert found == [
        "http://x.org/a/b/index.html", "http://x.org/a/en/", "http://x.org/a/b/c.html?id=2", "http://x.org/a/b/d",
        "http://x.org/e", "http://x.org/a/", "http://x.org/a/b/c.html?k=1#f", "http://x.org/h?u=/../", "http://y.org/i",
        "http://x.org/a/b/go?to=http://z.org/", "https://y.org/j", "mailto:me", "http://x.org/base/index.html",
        "http://x.org/index.html"]
    pages = spark.createDataFrame([(0, "http://x.org/bad/p", None), (1, "http://x.org/q/r", html[0].replace("index.html", "../bad/p"))],
                                  "page_id long, url string, html string")
    rules = spark.createDataFrame([("x.org", "/bad/", "block")], "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()
    assert {r["verdict"] for r in judged} == {"block"}


def labelled(spark, mark, clean=150, marked=150):
    """Made-up texts; ``mark`` changes the words of those labelled 1."""
    rng = random.Random(9)
    rows = [(k, " ".join(mark(prose(rng, 60), rng) if k % 2 else prose(rng, 60))) for k in range(clean + marked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 2).alias("toxic"))


def insult(words: list[str], rng: random.Random) -> list[str]:
    words[rng.randrange(50)] = rng.choice(["zzfoo", "zzbar", "zzbaz"])
    return words


@pytest.mark.parametrize("fit,score,mark", [
    (quality_model.fit_quality, quality_model.score_quality, lambda w, _: [x + "#*" for x in w]),
    (toxicity_model.fit_toxicity, toxicity_model.score_toxicity, insult)])
def test_classifiers_on_texts_they_have_not_seen(spark, documents, empty, fit, score, mark):
    docs, labels = labelled(spark, mark)
    model = fit(docs, labels.where("doc_id < 220"))
    unseen = [(r["doc_id"] % 2, r["score"]) for r in score(docs.where("doc_id >= 220"), model).collect()]
    assert np.mean([(s >= 0.5) == bool(y) for y, s in unseen]) >= 0.9
    everything = score(documents, model).collect()
    assert len(everything) == documents.count() and all(0 <= r["score"] <= 1 for r in everything)
    assert score(empty, model).count() == 0
    neutral = score(docs.limit(3), fit(docs, labels.limit(0))).collect()
    assert [r["score"] for r in neutral] == [0.5] * 3


def test_no_two_bytes_share_a_symbol():
    data = np.arange(256, dtype=np.uint8)
    assert len(np.unique(perplexity_filter.runs(data, np.arange(257)))) == 256


def test_quality_rules(spark, documents, texts, empty):
    rng = random.Random(2)
    junk = [(500 + k, " ".join(w + "%%#" for w in prose(rng, 80)), "en", None, 0, 0.0, 0) for k in range(3)]
    good = [(600 + k, " ".join(prose(rng, 80)) + "\nsame line\nsame line\n\n", "en", None, 0, 0.0, 0) for k in range(60)]
    rows = {r["doc_id"]: r for r in perplexity_filter.judge_quality(
        documents.union(spark.createDataFrame(junk + good, SCHEMA))).collect()}
    assert not any(rows[500 + k]["kept"] for k in range(3))
    assert sum(rows[600 + k]["kept"] for k in range(60)) >= 57 and rows[600]["n_dup_lines"] == 1
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert perplexity_filter.judge_quality(empty).count() == 0


def test_class_model_scores(spark, documents, texts, empty):
    rows = {r["doc_id"]: r for r in class_language_model.score_texts(documents, F.col("doc_id") % 4 != 0).collect()}
    tokens = {i: [*lower(t), None] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    space = sum(seen.values()) + len(seen) + 1
    for i, ws in tokens.items():
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in seen for w in ws), sum(seen.values()))
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / space) for w in ws))
    held = [i for i in texts if i % 4 == 0]
    assert sum(rows[i]["score"] for i in held) > sum(rows[i]["base_score"] for i in held)
    assert class_language_model.score_texts(empty, F.lit(True)).count() == 0
    assert {r["score"] for r in class_language_model.score_texts(documents, F.lit(False)).collect()} == {0.0}


def pair_likelihood(pairs: np.ndarray, classes: np.ndarray) -> float:
    member = np.eye(classes.max() + 1)[classes]
    between = member.T @ pairs @ member
    total = between[between > 0] @ np.log(between[between > 0])
    return total - sum(x[x > 0] @ np.log(x[x > 0]) for x in (between.sum(0), between.sum(1)))


def test_no_single_move_betters_the_exchange():
    pairs = np.random.default_rng(3).poisson(0.7, (22, 22)).astype(float)
    classes = class_language_model.exchange(pairs, 20, 4, sweeps=200)
    assert classes[20:].tolist() == [4, 5]
    best = pair_likelihood(pairs, classes)
    for word in range(20):
        for other in range(4):
            moved = classes.copy()
            moved[word] = other
            assert pair_likelihood(pairs, moved) <= best + 1e-9


def test_every_repeated_word_gets_the_class_of_its_language(spark):
    """Made-up languages: texts of one have nothing in common with those of the other."""
    rng = random.Random(9)
    words = [[f"{mark}{k}" for k in range(3000)] for mark in "xy"]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[i % 2], k=300))) for i in range(400)],
                                 "doc_id long, text string")
    rows = class_language_model.score_texts(docs, F.col("doc_id") < 300).where("doc_id >= 300").collect()
    # A word is one of 3,000 if its language is known, and one of 6,000 if not.
    assert sum(r["score"] for r in rows) / sum(r["n_tokens"] for r in rows) > -math.log10(6000) + 0.2


def test_chances_after_a_word_sum_to_one(spark, documents):
    texts = documents.select("text")
    vocabulary = (texts.mapInArrow(class_language_model._count_words, "word long, form int, n long")
                  .groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n")))
    model, others = class_language_model.fit_classes(texts, vocabulary)
    assert others.count() == 0  # so few words are all among the frequent ones
    inside = np.bincount(model.frequent.kinds, 10 ** model.emissions, len(model.tokens))
    forms = slice(class_language_model.CLASSES, class_language_model._END)
    inside[forms] += 10 ** model.unseen
    inside[-1] = 1
    used = model.tokens > 0
    assert inside[used] == pytest.approx(1)
    assert (10 ** model.transitions).sum(1) == pytest.approx(1)
