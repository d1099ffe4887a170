"""Byte-level BPE encoding and decoding.

A text is cut into words by the tokenizer's split pattern. Each word starts
as one token per byte, and the adjacent pair whose joined bytes have the
lowest rank merges (the leftmost of equals) until no pair has a rank.
Decoding joins the bytes of the ids.

Texts stay in their rows, so there is no shuffle. The rank table is
broadcast; its size is the vocabulary's. A task remembers a bounded number
of words and merges the new words of some texts together, one pair of each
word at a time, so that rare words cost little. A null text counts as empty
and has no tokens.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cogspark.llm.arrays import chunks

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 200_000
LONG_WORD = 200
SHORT_WORD = 32
NO_RANK = 1 << 40
SINGLE_BYTES = [bytes([b]) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file on the driver (one "base64 rank" per line)."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"the rank table lacks {len(missing)} single bytes")
    return ranks


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word; a word with a rank of its own is one token."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _merge_long_word(word, ranks)
    rank_of, none = ranks.get, 1 << 60
    parts = [SINGLE_BYTES[b] for b in word]
    pairs = [rank_of(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) < none:
        at = pairs.index(best)
        parts[at] = joined = parts[at] + parts.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = rank_of(joined + parts[at + 1], none)
        if at:
            pairs[at - 1] = rank_of(parts[at - 1] + joined, none)
    return [ranks[p] for p in parts]


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a queue of pairs, for runs of any length without a break."""
    size = len(word)
    end = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and end[at] < size and (rank := ranks.get(word[at:end[end[at]]])) is not None:
            heapq.heappush(queue, (rank, at, end[end[at]]))

    for at in range(size - 1):
        offer(at)
    while queue:
        _, at, stop = heapq.heappop(queue)
        middle = end[at]
        # A pair is out of date once either of its parts has merged with another.
        if middle < 0 or middle >= size or end[middle] != stop:
            continue
        end[at], end[middle] = stop, -1
        if stop < size:
            before[stop] = at
        offer(at)
        offer(before[at])
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


class WordMerger:
    """Merges many words at once, with the same ids as ``merge_word``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[b] for b in SINGLE_BYTES])
        # Every way to put a token together from two others, by the ids of both.
        self.width = max(ranks.values()) + 1
        pairs = sorted((left * self.width + right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                       if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None)
        self.pairs, self.pair_ranks = np.array([*pairs, (1 << 62, NO_RANK)]).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; a missing part (-1) joins with nothing."""
        pair = left * self.width + right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, packed as 32-bit integers."""
        out = [b""] * len(words)
        short = []
        for i, word in enumerate(words):
            if word not in self.ranks and len(word) <= SHORT_WORD:
                short.append(i)
            else:
                out[i] = array("i", merge_word(word, self.ranks)).tobytes()
        # Words of similar length share a table, so that little of it is empty.
        short.sort(key=lambda i: len(words[i]))
        for begin in range(0, len(short), 2048):
            some = short[begin:begin + 2048]
            for i, ids in zip(some, self._merge_short([words[i] for i in some])):
                out[i] = ids
        return out

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        # One column for each word; row 0 and the last one stay empty, as neighbours of the first and last part.
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rows = int(sizes.max()) + 2
        filled = np.arange(rows - 2) < sizes[:, None]
        parts = np.full((rows, len(words)), -1)
        parts[1:-1].T[filled] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.repeat(np.arange(1, rows + 1)[:, None], len(words), axis=1)
        before = after - 2
        # The lowest rank comes first, then the leftmost pair.
        order = np.full(parts.shape, NO_RANK * rows)
        order[:-1] = self._rank(parts[:-1], parts[1:]) * rows + np.arange(rows - 1)[:, None]
        while len(word := np.flatnonzero((best := order.min(axis=0)) < NO_RANK * rows)):
            rank, at = np.divmod(best[word], rows)
            gone = after[at, word]
            right, left = after[gone, word], before[at, word]
            parts[at, word], parts[gone, word] = rank, -1
            after[at, word], before[right, word] = right, at
            order[gone, word] = NO_RANK * rows
            order[at, word], order[left, word] = self._rank(
                np.stack([rank, parts[left, word]]), np.stack([parts[right, word], rank])) * rows + np.stack([at, left])
        kept = parts.T >= 0
        packed, ends = parts.T[kept].astype("i4").tobytes(), (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


class _Words:
    """Packed token ids of words, of which a bounded number is remembered."""

    def __init__(self, merger: WordMerger):
        self.merger = merger
        self.ids: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, texts: Iterable[list[str]]) -> list[bytes]:
        """Packed token ids of each text, given as its words."""
        if len(self.ids) > REMEMBERED_WORDS // 2:
            # Of the words before, those that come again stay.
            self.ids, self.earlier = {}, self.ids
        new = set(chain.from_iterable(texts)).difference(self.ids)
        self.ids.update((w, self.earlier[w]) for w in new if w in self.earlier)
        new = list(new.difference(self.earlier))
        self.ids.update(zip(new, self.merger.merge([w.encode("utf-8", "surrogatepass") for w in new])))
        return [b"".join(map(self.ids.__getitem__, words)) for words in texts]


class ByteBpe:
    """Encoder and decoder for one rank table, as column functions."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self._merger = spark.sparkContext.broadcast(WordMerger(ranks))

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        merger, words, split = self._merger, [], regex.compile(SPLIT_PATTERN)

        def encode(texts: pa.Array) -> pa.Array:
            if not words:
                words.append(_Words(merger.value))
            packed, ends = bytearray(), [0]
            for begin in range(0, len(texts), 1024):
                some = [t or "" for t in texts.slice(begin, 1024).to_pylist()]
                for part in chunks(some):
                    for ids in words[0].encode([split.findall(t) for t in some[part]]):
                        packed += ids
                        ends.append(len(packed) // 4)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, "i4")))

        return encode

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        merger, pieces = self._merger, {}

        def decode(rows: pa.Array) -> pa.Array:
            if not pieces:
                pieces.update({rank: token for token, rank in merger.value.ranks.items()})
            return pa.array([b"".join(map(pieces.__getitem__, r.values.to_numpy(zero_copy_only=False).tolist()))
                             if r.is_valid else None for r in rows], pa.binary())

        return decode

    def encode(self, text: Column) -> Column:
        """Token ids of each whole text."""
        encode = self._encoder()

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            return encode(texts)

        # Spark would encode again for every use of the ids if it could assume that this changes nothing.
        return ids.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """Bytes of each sequence of token ids."""
        decode = self._decoder()

        @F.arrow_udf("binary")
        def decoded(rows: pa.Array) -> pa.Array:
            return decode(rows)

        return decoded(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """Struct column (ids, decoded): token ids of each whole text, and the bytes that these decode to.

        One Python worker does both, where two columns would keep two workers for each task.
        """
        encode, decode = self._encoder(), self._decoder()

        @F.arrow_udf("ids array<int>, decoded binary")
        def coded(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        return coded.asNondeterministic()(text)
