"""Rearrange documents for fill-in-the-middle training, and put them back in order.

Two cuts, drawn from a hash of ``doc_id``, part a text into prefix, middle and
suffix.  Most texts become ``<P>prefix<S>suffix<M>middle`` (form ``psm``), some
``<S>suffix<P>prefix<M>middle`` (``spm``); the rest, and texts that are empty or
hold one of the marks, stay ``plain``.

The texts of a batch are moved as one run of bytes.  Each part has a distance to
go; it is written where the part begins, as a difference from the part before, and a
running sum gives every byte its distance.  One scatter then builds all outputs.
Going back, the marks in the output show where the parts lie, and one gather in
their old order restores the texts.  Cuts count code points, never bytes.

A null text reads as empty.  Memory follows the longest text, or a few MiB.  Rows are
treated one by one, so repeated rows give repeated results; a null ``doc_id`` hashes like an
empty one.  Columns of the input named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.corpus import free_name, read
from snaplake.llm.words import chunks, text_bytes

#: Of 100 documents, so many are rearranged, and of 100 of these so many with the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20

PREFIX, MIDDLE, SUFFIX = 0, 1, 2
_MARKS = [np.frombuffer(mark, np.uint8) for mark in (b"<P>", b"<M>", b"<S>")]
_WIDTH = 3
_FORMS = np.array(["plain", "psm", "spm"])
#: The parts in the order of the output, by form.
_LAYOUT = np.array([[PREFIX, MIDDLE, SUFFIX], [PREFIX, SUFFIX, MIDDLE], [SUFFIX, PREFIX, MIDDLE]])
_RESULTS = ["n", "form", "prefix_chars", "middle_chars"]


def _marks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin, and which they are (a mark that spans two texts included)."""
    at = np.flatnonzero(data[:-2] == _MARKS[0][0]) if len(data) > 2 else np.zeros(0, np.int64)
    at = at[data[at + 2] == _MARKS[0][2]]
    kinds = np.full(len(at), -1)
    for kind, mark in enumerate(_MARKS):
        kinds[data[at + 1] == mark[1]] = kind
    return at[kinds >= 0], kinds[kinds >= 0]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _before(values: np.ndarray) -> np.ndarray:
    """The sum of the values before each, row by row."""
    return np.cumsum(values, 1) - values


def rearranged(texts: pa.Array, draws: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Outputs, lengths in code points, forms, and prefix and middle in code points.

    ``draws`` holds four numbers for each text: two for the cuts, two for the form."""
    data, offsets = text_bytes(texts)
    points = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(points, offsets)
    length = np.diff(first)
    cuts = np.sort(draws[:, :2] % (length[:, None] + 1), 1)
    at, _ = _marks(data)
    text = np.searchsorted(offsets, at, "right") - 1
    marked = np.zeros(len(length), bool)
    marked[text[at + _WIDTH <= offsets[text + 1]]] = True
    plain = (length == 0) | marked | (draws[:, 2] % 100 >= REARRANGED)
    form = np.where(plain, 0, np.where(draws[:, 3] % 100 < SUFFIX_FIRST, 2, 1))

    # Bytes at which the parts begin and end; the end of the data stands for a last code point.
    places = np.append(points, len(data))
    edges = np.stack([offsets[:-1], places[first[:-1] + cuts[:, 0]], places[first[:-1] + cuts[:, 1]], offsets[1:]], 1)
    begin, size = edges[:, :3], np.diff(edges, axis=1)
    layout, mark = _LAYOUT[form], np.where(plain, 0, _WIDTH)
    ends = np.append(0, np.cumsum(size.sum(1) + 3 * mark))
    row = np.arange(len(form))[:, None]
    lead = ends[:-1, None] + _before(size[row, layout] + mark[:, None])
    target = np.empty_like(begin)
    target[row, layout] = lead + mark[:, None]

    steps = np.zeros(len(data) + 1, np.int64)
    filled = size > 0
    steps[begin[filled]] = np.diff((target - begin)[filled], prepend=0)
    out = np.empty(ends[-1], np.uint8)
    out[np.arange(len(data)) + np.cumsum(steps[:-1])] = data
    for part, letters in enumerate(_MARKS):
        spots = (target[:, part] - _WIDTH)[~plain]
        out[spots[:, None] + np.arange(_WIDTH)] = letters
    return _strings(out, ends), length, form, cuts


def restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts, from the outputs and their forms."""
    data, offsets = text_bytes(outputs)
    at, kinds = _marks(data)
    text = np.searchsorted(offsets, at, "right") - 1
    own = (forms[text] > 0) & (at + _WIDTH <= offsets[text + 1])
    rows = np.flatnonzero(forms > 0)
    at, kinds = at[own].reshape(len(rows), 3), kinds[own].reshape(len(rows), 3)
    # Begin and size of each text's three parts in the output, in the order of the text.
    begin = np.repeat(offsets[:-1, None], 3, 1)
    size = np.zeros_like(begin)
    size[:, 0] = np.diff(offsets)
    order = kinds.argsort(1)
    ends = np.concatenate([at[:, 1:], offsets[rows + 1][:, None]], 1)
    begin[rows] = np.take_along_axis(at + _WIDTH, order, 1)
    size[rows] = np.take_along_axis(ends - at - _WIDTH, order, 1)
    ends = np.append(0, np.cumsum(size.sum(1)))
    begin, size = begin.reshape(-1), size.reshape(-1)
    source = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(ends[-1])
    return _strings(data[source], ends)


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``documents`` with ``text`` rearranged, its length ``n`` in code points, its ``form``, and
    ``prefix_chars`` and ``middle_chars`` (null if plain).

    The draws come from a SHA-256 of ``seed:doc_id``, so reruns agree."""
    kept = [c for c in documents.columns if c.lower() not in _RESULTS]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                    .cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                drawn = part.column(part.num_columns - 1).flatten().to_numpy().reshape(-1, 4)
                out, length, form, cuts = rearranged(part.column("text"), drawn)
                columns = [out if c == "text" else part.column(i) for i, c in enumerate(kept)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(length), pa.array(_FORMS[form].tolist(), pa.string()),
                     *(pa.array(x, mask=form == 0) for x in (cuts[:, 0], cuts[:, 1] - cuts[:, 0]))],
                    [*kept, *_RESULTS])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema)
    return documents.select(*kept, draws.alias(free_name(documents, "draws"))).mapInArrow(
        run, f"{kinds}, n long, form string, prefix_chars long, middle_chars long")


def put_back(rearranged_documents: DataFrame, column: str = "restored") -> DataFrame:
    """Add the text in its old order, from ``text`` and ``form`` alone."""
    names = [c for c in rearranged_documents.columns if c.lower() != column.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                form = np.searchsorted(_FORMS, np.array(part.column("form").to_pylist(), _FORMS.dtype))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, restored(part.column("text"), form)], [*names, column])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rearranged_documents.select(*names).schema)
    return rearranged_documents.select(*names).mapInArrow(run, f"{kinds}`{column}` string")


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form and part lengths of every document, with digests of its output and of the text put back."""
    found = put_back(fill_in_middle(read(spark, base_dir, "documents").select("doc_id", "text")))
    return found.select("doc_id", *_RESULTS, *[
        F.sha2(F.col(text).cast("binary"), 256).alias(digest)
        for text, digest in (("text", "output_sha256"), ("restored", "restored_sha256"))])
