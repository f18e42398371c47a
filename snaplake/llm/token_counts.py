"""Count the tokens of whole texts by byte-pair merging, without making tokens.

A piece of text starts as single symbols in a linked list, with its mergeable
neighbours in a heap by rank.  The lowest-ranked pair is merged again and again;
the count is the number of symbols at the start less the number of merges.

The vocabulary file decides how a text is normalised and split into pieces.  No
piece reaches across white space, so a text's count is the sum over its words,
and each task counts a distinct word once while it remembers it.

Null and empty texts have 0 bytes and 0 tokens.  The strings of special tokens
count as one token each wherever they stand in a text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaplake.llm.corpus import read
from snaplake.llm.words import chunks, find_words

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


#: Symbols are numbered below this; a pair of them is one integer.
_SYMBOLS = 1 << 20
_GONE = -_SYMBOLS * _SYMBOLS


def merged_length(symbols: list[int], merges: dict[int, tuple[int, int]]) -> int:
    """How many symbols are left when no neighbours can be merged.

    ``merges`` gives the rank and the merged symbol of a pair ``a * _SYMBOLS + b``.
    """
    count = left = len(symbols)
    known = merges.get
    bits = count.bit_length()
    place = (1 << bits) - 1
    heap = []
    last = symbols[0]
    for i in range(1, count):
        now = symbols[i]
        if found := known(last * _SYMBOLS + now):
            heap.append(found[0] << bits | i - 1)
        last = now
    if not heap:
        return count
    heapify(heap)
    after = list(range(1, count + 1))
    before = list(range(-1, count))
    while heap:
        least = heappop(heap)
        i = least & place
        j = after[i]
        if j >= count:
            continue
        found = known(symbols[i] * _SYMBOLS + symbols[j])
        if not found or found[0] != least >> bits:
            continue  # one of the two has been merged with another since
        merged = symbols[i] = found[1]
        symbols[j] = _GONE
        left -= 1
        after[i] = k = after[j]
        before[k] = i
        if k < count and (found := known(merged * _SYMBOLS + symbols[k])):
            heappush(heap, found[0] << bits | i)
        h = before[i]
        if h >= 0 and (found := known(symbols[h] * _SYMBOLS + merged)):
            heappush(heap, found[0] << bits | h)
    return left


class TokenCounter:
    """Counts tokens as the vocabulary in ``definition`` (a tokenizer's JSON text) makes them."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        library = Tokenizer.from_str(definition)
        self.normalise = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        merges = (m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"])
        numbers = self.numbers = parts["model"]["vocab"]
        self.merges = {numbers[a] * _SYMBOLS + numbers[b]: (rank, numbers[a + b])
                       for rank, (a, b) in enumerate(merges)}
        self.suffix = parts["model"].get("end_of_word_suffix") or ""
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[int, int] = {}
        self.pieces: dict[str, int] = {}

    def piece_tokens(self, piece: str) -> int:
        found = self.pieces.get(piece)
        if found is None:
            symbols = [self.numbers[c] for c in piece]
            symbols[-1] = self.numbers[piece[-1] + self.suffix]
            found = self.pieces[piece] = merged_length(symbols, self.merges)
        return found

    def count(self, text: str) -> int:
        """The tokens of one text."""
        text, total = self.special.subn(" ", text)
        return total + sum(self.piece_tokens(piece) for piece, _ in self.split(self.normalise(text)))

    def count_words(self, words: list[str]) -> list[int]:
        """The tokens of each word.  ASCII keeps its length in all steps, so such words go together."""
        plain = [i for i, word in enumerate(words) if word.isascii() and "<|" not in word]
        counts = [0] * len(words)
        bounds = np.cumsum([0, *(len(words[i]) + 1 for i in plain)])
        pieces = self.split(self.normalise(" ".join([words[i] for i in plain]))) if plain else []
        owners = np.searchsorted(bounds, [span[0] for _, span in pieces], "right") - 1
        for owner, (piece, _) in zip(owners.tolist(), pieces, strict=True):
            counts[plain[owner]] += self.piece_tokens(piece)
        for i in set(range(len(words))).difference(plain):
            counts[i] = self.count(words[i])
        return counts

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """The tokens of each text."""
        words = find_words(texts)
        distinct, where, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.pieces.clear()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        data = words.data.tobytes()
        spans = zip(words.start[where[new]].tolist(), words.end[where[new]].tolist(), strict=True)
        found = self.count_words([data[a:b].decode() for a, b in spans])
        self.known.update(zip([keys[i] for i in new], found, strict=True))
        counts = np.array([self.known[key] for key in keys], np.int64)
        sums = np.concatenate([[0], np.cumsum(counts[inverse])])
        return sums[words.first[1:]] - sums[words.first[:-1]]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    ``vocabulary`` is the path of a tokenizer's JSON file on the driver.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition)
        for batch in batches:
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"),
                     pa.array(counter.count_texts(part.column("text")))], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", size, "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read(spark, base_dir, "documents"), os.path.join(folder, VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
