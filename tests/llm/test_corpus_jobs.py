"""The jobs over whole tables, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from snaplake.llm import (
    benchmark_overlap, class_language_model, near_copies, perplexity_filter, quality_model, repeated_passages,
    source_mix, token_counts, toxicity_model, url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, base) -> dict:
    return {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def lower(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_text_scores(spark, base, docs):
    tokens = {i: [*lower(r.text), None] for i, r in docs.items()}
    seen = Counter(w for i, ws in tokens.items() if fold(i, 7) != 2 for w in ws)
    space = sum(seen.values()) + len(seen) + 1
    rows = by_id(class_language_model.text_scores(spark, base))
    assert rows.keys() == docs.keys()
    for i, r in rows.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(i, 7) == 2, len(tokens[i]), sum(w in seen for w in tokens[i]), sum(seen.values()))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / space) for w in tokens[i]))
        assert math.isfinite(r.score) and r.score < 0


def test_quality_verdicts(spark, base, docs):
    rows = by_id(perplexity_filter.quality_verdicts(spark, base))
    assert rows.keys() == docs.keys()
    for i, r in rows.items():
        text = docs[i].text or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert any(r.kept for r in rows.values())


@pytest.mark.parametrize("job,folds,held", [
    (toxicity_model.toxicity_scores, 4, 2), (quality_model.quality_scores, 5, 0)])
def test_classifier_jobs(spark, base, docs, job, folds, held):
    rows = by_id(job(spark, base))
    assert rows.keys() == docs.keys()
    for i, r in rows.items():
        assert r.held_out == (fold(i, folds) == held) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_factorisation_machine_adds_up_all_pairs():
    rng = np.random.default_rng(4)
    size = quality_model.SIZE
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, quality_model.FACTORS)))
    text = "one two two three. one\nfour!"
    index, value, _ = quality_model.merged(*quality_model.features(pa.array([text])))
    assert len(set(index.tolist())) == len(index)
    logit = 0.3 + model.weights[index] @ value + sum(
        model.factors[index[a]] @ model.factors[index[b]] * value[a] * value[b]
        for a in range(len(index)) for b in range(a))
    assert model.score(pa.array([text]))[0] == pytest.approx(1 / (1 + math.exp(-logit)), rel=1e-4)


def test_url_verdicts(spark, base):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    expected = []
    for page in spark.read.parquet(f"{base}/pages.parquet").collect():
        rest = (page.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        expected.append((page.page_id, host, path, rule, verdict))
    rows = url_filter.url_verdicts(spark, base).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
    assert {e[4] for e in expected} == {"allow", "block"}


def test_token_counts(spark, base, docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    rows = by_id(token_counts.token_counts(spark, base))
    assert rows.keys() == docs.keys()
    for i, r in rows.items():
        text = docs[i].text or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count, count > 2048)


def test_source_mix(spark, base, docs):
    sizes, taken = Counter(), Counter()
    rows = by_id(source_mix.source_mix(spark, base))
    assert rows.keys() == docs.keys()
    for i, r in rows.items():
        assert r.size == len(WORD.findall(docs[i].text or "")) and 0 <= r.taken <= 2 * r.size
        sizes[docs[i].source] += r.size
        taken[docs[i].source] += r.taken
    for i, r in rows.items():
        assert r.source_size == sizes[docs[i].source] and abs(taken[docs[i].source] - r.target) <= 3
    assert sum(taken.values()) == pytest.approx(1.5 * sum(sizes.values()), abs=3)


def test_near_copy_groups(spark, base, docs):
    sets = {}
    for i, r in docs.items():
        w = lower(r.text)
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {i: (r.n_shingles, r.component_id, r.kept) for i, r in by_id(near_copies.near_copy_groups(spark, base)).items()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_contaminated_documents(spark, base, docs):
    items = spark.read.parquet(f"{base}/benchmark.parquet").collect()
    windows = {tuple(w[k:k + 13]) for w in (lower(r.text) for r in items) for k in range(len(w) - 12)}
    exact = {i for i, r in docs.items() for w in [lower(r.text)] if any(tuple(w[k:k + 13]) in windows for k in range(len(w) - 12))}
    found = {r.doc_id for r in benchmark_overlap.contaminated_documents(spark, base).collect()}
    assert exact and exact <= found and len(found) < len(docs) / 10


def test_repeats_removed(spark, base, docs):
    first, rows = {}, by_id(repeated_passages.repeats_removed(spark, base))
    assert rows.keys() == docs.keys()
    for i in sorted(docs):
        words, gone = WORD.findall(docs[i].text or ""), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) == (
            len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
