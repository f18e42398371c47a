"""Remove passages that already stand in an earlier document.

A window is ``WINDOW`` consecutive words of one document.  Every word covered by
a window whose word sequence also starts in a document with a smaller id goes;
windows are judged on the texts as they come in.

1. One pass hashes all windows and packs them into arrays, dealt to buckets by
   the least four-word hash inside a window, so that neighbouring windows of a
   passage mostly meet in one bucket.
2. Each bucket confirms the windows that recur, with the first document that
   has each.  Passages are kept in pieces of 64 windows; what leaves a bucket is
   which piece of which first document another document needs.  A bucket that a
   common passage fills is compared in parts.  The first documents of each part
   are then compared with those of the others, dealt anew by window.
3. The first documents cut the confirmed pieces out of their texts.
4. Each task compiles the pieces that its documents need into Aho-Corasick
   automata and streams these documents through them.  A hit is extended word
   by word, so only real copies are removed, whatever the hashes said.

The automata hold cuts of seven words: any 13 words hold one whole cut.
A passage that very many documents share is one piece, joined to each of them.

Null texts have no words.  Rows without an id neither lose words nor count as
earlier documents; rows that share an id are one document in this sense.  Text
without repeats stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.corpus import WORD, free_name, read, written
from snaplake.llm.words import chunks, find_words, mix, shingles

WINDOW = 13
PIECE = 64
_CUT = (WINDOW + 1) // 2
_LEAD = 4
#: Text that one bucket stands for, in bytes; a bucket is held packed in memory.
BUCKET_BYTES = 16 << 20
#: Windows that one task holds; a bucket with more is split.
PART_WINDOWS = BUCKET_BYTES // 4
#: Windows that are unpacked and compared at once.
OPEN_WINDOWS = 1 << 19
#: Text whose passages share one automaton; it takes many times their size.
AUTOMATON_BYTES = 1 << 20


def _pack(values: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    out[:, :len(data) // count] = np.frombuffer(data, np.uint8).reshape(count, -1)
    return out.reshape(-1).view("<u8")


def _deal(part: pa.RecordBatch, buckets: int):
    """A batch's words, its windows, the word each starts with, and the bucket of each."""
    words = find_words(part.column("text"))
    hashes = words.hashes()
    windows, bounds = shingles(hashes, words.first, WINDOW)
    if not len(windows):
        return words, windows, np.zeros(0, np.int64), np.zeros(0, np.int64)
    spots = np.arange(len(windows)) + np.repeat(words.first[:-1] - bounds[:-1], np.diff(bounds))
    lead, _ = shingles(hashes, np.array([0, len(hashes)]), _LEAD)
    least = lead[:len(hashes) - WINDOW + 1].copy()
    for k in range(1, WINDOW - _LEAD + 1):
        np.minimum(least, lead[k:k + len(least)], out=least)
    return words, windows, spots, _spread(least[spots] * np.uint64(0x9E3779B97F4A7C15), buckets)


def _spread(hashes: np.ndarray, count: int) -> np.ndarray:
    """Numbers under ``count``, in the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _count_windows(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found, counts = np.unique(_deal(part, buckets)[-1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["bucket", "windows"])
    return run


def split_buckets(texts: DataFrame, buckets: int) -> tuple[np.ndarray, int]:
    """The parts of each bucket, and to how many groups the first documents of split buckets go."""
    counted = (texts.mapInArrow(_count_windows(buckets), "bucket long, windows long")
               .groupBy("bucket").agg(F.sum("windows").alias("windows")).toArrow())
    sizes = np.zeros(buckets, np.int64)
    sizes[counted["bucket"].to_numpy()] = counted["windows"].to_numpy()
    most = min(PART_WINDOWS, 2 * int(sizes.sum()) // buckets + 1)
    parts = np.maximum(-(-sizes // most), 1)
    return parts, -(-int(sizes[parts > 1].sum()) // most)


def window_blocks(parts: np.ndarray):
    """Pack windows for each part of each bucket; ``parts`` is how many a bucket has."""
    buckets, begin = len(parts), np.cumsum(parts) - parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words, windows, spots, dealt = _deal(part, buckets)
                if not len(windows):
                    continue
                order = np.argsort(windows, kind="stable")
                order = order[np.argsort(dealt[order].astype(np.min_scalar_type(buckets)), kind="stable")]
                dealt = dealt[order]
                cuts = np.flatnonzero(np.concatenate([[True], dealt[1:] != dealt[:-1]]))
                found = dealt[cuts]
                ids = part.column("doc_id").to_numpy()
                # Any part will do for a batch; its windows choose, so a repeated task chooses alike.
                groups = begin[found] + (int(mix(windows[:1])[0]) >> 16) % parts[found]
                rows = []
                for group, own in zip(groups, np.split(order, cuts[1:]), strict=True):
                    spot = spots[own]
                    text = np.searchsorted(words.first, spot, "right") - 1
                    used = np.unique(text)
                    rows.append(_block(group, windows[own], spot, ids[used], words.first[used]))
                yield _table(rows, _BLOCK)
    return run


def _block(bucket: int, hashes: np.ndarray, spots: np.ndarray, ids: np.ndarray, firsts: np.ndarray) -> tuple:
    """Sorted windows as one row; text ``ids[k]`` begins at spot ``firsts[k]``."""
    return (int(bucket), len(hashes), _pack(np.diff(hashes, prepend=np.uint64(0))), _pack(spots.astype(np.uint64)),
            ids.tobytes(), firsts.astype(np.int64).tobytes())


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


_BLOCK = pa.schema([("bucket", pa.int32()), ("windows", pa.int64()), ("hashes", pa.binary()),
                    ("spots", pa.binary()), ("ids", pa.binary()), ("firsts", pa.binary())])
_BLOCK_SQL = "bucket int, windows long, hashes binary, spots binary, ids binary, firsts binary"
_NEED_SQL = "source long, piece int, mask long, doc_id long"
_LINK = pa.schema([("source", pa.int64()), ("piece", pa.int32()), ("mask", pa.int64()), ("doc_id", pa.int64()), *_BLOCK])


def _ranges(rows: list[dict], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The windows of a bucket with the document and spot of each, in ranges of their
    hashes with about ``most`` windows, so that equal windows come together."""
    hashes = [np.cumsum(_unpack(row["hashes"], row["windows"])) for row in rows]
    count = -(-sum(map(len, hashes)) // most)
    limits = np.arange(1, count, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // count)
    cuts = [[0, *np.searchsorted(h, limits), len(h)] for h in hashes]
    for k in range(count):
        found = []
        for row, all_hashes, cut in zip(rows, hashes, cuts, strict=True):
            begin, end = int(cut[k]), int(cut[k + 1])
            if begin < end:
                width = len(row["spots"]) // row["windows"]
                spot = _unpack(row["spots"][begin * width:end * width], end - begin).astype(np.int64)
                first = np.frombuffer(row["firsts"], np.int64)
                text = np.searchsorted(first, spot, "right") - 1
                found.append((all_hashes[begin:end], np.frombuffer(row["ids"], np.int64)[text], spot - first[text]))
        if found:
            yield tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _recurring(hashes: np.ndarray, docs: np.ndarray, spots: np.ndarray):
    """Recurring windows as rows of first document, piece and bit; the rows of first document,
    piece and document that needs it; and all distinct windows with the first document of
    each and the spot there."""
    order = np.argsort(hashes, kind="stable")
    hashes, docs, spots = hashes[order], docs[order], spots[order]
    start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    counts = np.diff(np.append(start, len(hashes)))
    least = np.minimum.reduceat(docs, start)
    recurs = np.maximum.reduceat(docs, start) > least
    least = np.repeat(least, counts)
    first = np.flatnonzero(docs == least)
    first = first[np.searchsorted(first, start)]
    later = np.flatnonzero(docs > least)
    origin = np.repeat(first, counts)[later]
    needs = _distinct(np.stack([docs[origin], spots[origin] // PIECE, docs[later]], 1))
    origin = first[recurs]
    bits = np.stack([docs[origin], spots[origin] // PIECE, spots[origin] % PIECE], 1)
    return bits, needs, (hashes[start], docs[first], spots[first])


def _links(bits: np.ndarray, needs: np.ndarray) -> pa.RecordBatch:
    """The recurring windows of first documents as bits of their pieces, and the pieces
    that other documents need (mask 0)."""
    bits, needs = _distinct(bits), _distinct(needs)
    keys, masks = bits[:0], np.zeros(0, np.int64)
    if len(bits):
        begin = np.flatnonzero(np.concatenate([[True], (bits[1:, :2] != bits[:-1, :2]).any(1)]))
        keys = bits[begin]
        masks = np.bitwise_or.reduceat(np.uint64(1) << bits[:, 2].astype(np.uint64), begin).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([keys[:, 0], needs[:, 0]])),
         pa.array(np.concatenate([keys[:, 1], needs[:, 1]]).astype(np.int32)),
         pa.array(np.concatenate([masks, np.zeros(len(needs), np.int64)])),
         pa.array(np.concatenate([keys[:, 0], needs[:, 2]]))],
        ["source", "piece", "mask", "doc_id"])


def _distinct(rows: np.ndarray) -> np.ndarray:
    if not len(rows):
        return rows
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])]


def _first_blocks(hashes: np.ndarray, docs: np.ndarray, spots: np.ndarray, groups: int) -> pa.RecordBatch:
    """Pack sorted distinct windows for ``groups`` groups, by the window alone."""
    group_of = _spread(hashes, groups)
    cuts = np.flatnonzero(np.concatenate([[True], group_of[1:] != group_of[:-1], [True]]))
    rows = []
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        group, own = group_of[begin], slice(begin, end)
        ids, text = np.unique(docs[own], return_inverse=True)
        length = np.zeros(len(ids), np.int64)
        np.maximum.at(length, text, spots[own] + 1)
        firsts = np.cumsum(length) - length
        rows.append(_block(group, hashes[own], firsts[text] + spots[own], ids, firsts))
    return _table(rows, _BLOCK)


def _confirm(split: np.ndarray, groups: int):
    """Compare each bucket; for the buckets in ``split``, also pass on their first documents."""
    def widened(batch: pa.RecordBatch) -> pa.RecordBatch:
        have = dict(zip(batch.schema.names, batch.columns, strict=True))
        return pa.RecordBatch.from_arrays(
            [have.get(f.name, pa.nulls(batch.num_rows, f.type)) for f in _LINK], schema=_LINK)

    def compared(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        bits, needs = [], []
        for windows in _ranges(rows, OPEN_WINDOWS):
            recurring, needed, firsts = _recurring(*windows)
            bits.append(recurring)
            needs.append(needed)
            if split[rows[0]["bucket"]]:
                yield widened(_first_blocks(*firsts, groups))
        yield widened(_links(np.concatenate(bits), np.concatenate(needs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for at in range(batch.num_rows):
                row, = batch.slice(at, 1).to_pylist()
                if rows and rows[0]["bucket"] != row["bucket"]:
                    yield from compared(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield from compared(rows)
    return run


def _compare(blocks: DataFrame, split: np.ndarray, groups: int) -> DataFrame:
    return written(blocks.repartitionById(len(split), F.col("bucket")).sortWithinPartitions("bucket")
                   .mapInArrow(_confirm(split, groups), f"{_NEED_SQL}, {_BLOCK_SQL}"), "repeated-passages")


def find_links(texts: DataFrame, buckets: int) -> DataFrame:
    """Which pieces of first documents recur, and which documents need them."""
    parts, groups = split_buckets(texts, buckets)
    found = _compare(texts.mapInArrow(window_blocks(parts), _BLOCK_SQL), np.repeat(parts > 1, parts), groups)
    links = found.where("source is not null")
    if groups:
        firsts = found.where("bucket is not null").select(*_BLOCK.names)
        links = links.union(_compare(firsts, np.zeros(groups, bool), 0))
    return links.select("source", "piece", "mask", "doc_id")


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each confirmed piece (last column), as texts with single spaces."""
    for batch in batches:
        out = []
        columns = batch.column("doc_id"), batch.column("text"), batch.column(batch.num_columns - 1)
        for doc, text, pieces in zip(*columns, strict=True):
            if not pieces.is_valid:
                continue
            words = text.as_py().encode().split()
            for piece in pieces.as_py():
                mask, at, passages = piece["mask"] % (1 << 64), piece["piece"] * PIECE, []
                while mask:
                    skip = (mask & -mask).bit_length() - 1
                    run = (~(mask >> skip) & ((mask >> skip) + 1)).bit_length() - 1
                    passages.append(b" ".join(words[at + skip:at + skip + run + WINDOW - 1]).decode())
                    mask &= ~(((1 << run) - 1) << skip)
                out.append((doc.as_py(), piece["piece"], passages))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                    pa.int64(), pa.int32(), pa.list_(pa.string())), strict=True)],
                ["source", "piece", "passages"])


class Automaton:
    """Finds every run of ``WINDOW`` or more words that a text shares with a passage."""

    def __init__(self, passages: list[str]):
        self.passages = [p.encode().split() for p in passages]
        places: dict[str, list] = {}
        for number, words in enumerate(self.passages):
            for at in range(0, len(words) - _CUT + 1, _CUT):
                cut = f" {b' '.join(words[at:at + _CUT]).decode()} "
                places.setdefault(cut, []).append((number, at))
        self.found = ahocorasick.Automaton()
        for cut, where in places.items():
            self.found.add_word(cut, where)
        self.found.make_automaton()

    def covered(self, words: list[bytes], own: set[int]) -> np.ndarray:
        """Marks the words that stand in a run shared with one of the passages ``own``."""
        gone = np.zeros(len(words), bool)
        text = f" {b' '.join(words).decode()} "
        hits = list(self.found.iter(text))
        if not hits:
            return gone
        # The last character of a hit is the space before its next word.
        spaces = np.flatnonzero(np.array([text]).view(np.uint32) == 32)
        ends = np.searchsorted(spaces, [end for end, _ in hits])
        seen: dict[tuple[int, int], int] = {}
        for end, (_, where) in zip(ends.tolist(), hits, strict=True):
            start = end - _CUT
            for number, at in where:
                if number not in own or seen.get((number, start - at), 0) > start:
                    continue
                passage = self.passages[number]
                left, right, shift = start, end, at - start
                while left and left + shift and words[left - 1] == passage[left - 1 + shift]:
                    left -= 1
                while right < len(words) and right + shift < len(passage) and words[right] == passage[right + shift]:
                    right += 1
                seen[number, start - at] = right
                if right - left >= WINDOW:
                    gone[left:right] = True
        return gone


def _without(text: str, gone: np.ndarray) -> str:
    """``text`` without the marked words and the space after each."""
    words = find_words(pa.array([text]))
    keep = np.ones(len(words.data), bool)
    after = np.append(words.start[1:], len(words.data))
    edges = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(edges, words.start[gone], 1)
    np.add.at(edges, after[gone], -1)
    keep = np.cumsum(edges[:-1]) == 0
    return words.data[keep].tobytes().decode()


def _remove(names: list[str]):
    """Cut the passages in the last column from ``text``; ``names`` are those of the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=AUTOMATON_BYTES):
                lists = part.column(part.num_columns - 1).to_pylist()
                numbers: dict[str, int] = {}
                for passages in lists:
                    for passage in passages or ():
                        numbers.setdefault(passage, len(numbers))
                texts = part.column("text").fill_null("")
                removed = np.zeros(part.num_rows, np.int64)
                if numbers:
                    automaton = Automaton(list(numbers))
                    texts = texts.to_pylist()
                    for row, passages in enumerate(lists):
                        if passages:
                            gone = automaton.covered(texts[row].encode().split(),
                                                     {numbers[p] for p in passages})
                            if gone.any():
                                removed[row] = gone.sum()
                                texts[row] = _without(texts[row], gone)
                    texts = pa.array(texts, pa.string())
                kept = part.set_column(part.schema.get_field_index("text"), "text", texts)
                yield pa.RecordBatch.from_arrays([*kept.columns[:-1], pa.array(removed)], names)
    return run


def remove_repeats(documents: DataFrame, count: str = "n_removed") -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the number of removed
    words as ``count``, in place of any column of that name."""
    spark = documents.sparkSession
    documents = documents.drop(count).withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * spark.sparkContext.defaultParallelism, -(-size // BUCKET_BYTES))
    links = find_links(texts, buckets)

    pieces = (links.where("mask <> 0").groupBy("source", "piece").agg(F.bit_or("mask").alias("mask"))
              .groupBy(F.col("source").alias("doc_id"))
              .agg(F.collect_list(F.struct("piece", "mask")).alias("pieces")))
    # Left joins of the same columns: the texts are shuffled once and read twice.
    own = free_name(documents, "passages")
    cut = (documents.join(pieces.withColumnRenamed("pieces", own), "doc_id", "left").select(*documents.columns, own)
           .mapInArrow(_cut_pieces, "source long, piece int, passages array<string>"))
    needed = (links.where("mask = 0").select("source", "piece", "doc_id").distinct()
              .join(cut, ["source", "piece"])
              .groupBy("doc_id").agg(F.flatten(F.collect_list("passages")).alias(own)))
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in documents.schema)
    return (documents.join(needed, "doc_id", "left").select(*documents.columns, own)
            .mapInArrow(_remove([*documents.columns, count]), f"{kinds}`{count}` long"))


def repeats_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the words that stay."""
    cleaned = remove_repeats(read(spark, base_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select(
        "doc_id", (F.regexp_count("text", F.lit(WORD)) + F.col("n_removed")).alias("n_words"),
        "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
