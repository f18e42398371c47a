"""Texts rearranged for fill-in-the-middle, against plain string slices."""

from __future__ import annotations

import hashlib
import random

from snaplake.llm.fill_in_middle import fill_in_middle, put_back, rearranged_documents

# Made-up texts: nothing, one sign, marks whole and in part, and many widths of code points.
ODD = [None, "", "x", "é", "<P>", "a<M>b", "<", "<P", "S>", "<<PP>>", "日本語<S", "\n\n", "😀" * 5, "x" * 3000 + "é", "a\x00b"]


def expected(doc_id, text: str | None, seed: int = 1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slices_and_goes_back(spark):
    rng = random.Random(3)
    signs = "ab <>PSM\né日😀"
    texts = ODD * 20 + ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(700)]
    rows = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(i, t, "old", 7) for i, t in rows], "doc_id long, text string, form string, draws int")
    found = put_back(fill_in_middle(docs), "text_again")
    assert found.columns == ["doc_id", "text", "draws", "n", "form", "prefix_chars", "middle_chars", "text_again"]
    got = [(r.doc_id, r.draws, (r.n, r.form, r.prefix_chars, r.middle_chars, r.text), r.text_again) for r in found.collect()]
    want = [(i, 7, expected(i, t), t or "") for i, t in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {w[2][1] for w in want} == {"plain", "psm", "spm"}


def test_every_document_of_a_folder(spark, data_dir):
    base = f"{data_dir}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    report = rearranged_documents(spark, base)
    assert report.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    rows = {r.doc_id: r for r in report.collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        *facts, output = expected(doc_id, text)
        assert [*rows[doc_id]][1:5] == facts
        assert rows[doc_id].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert rows[doc_id].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
