"""Vectorised text primitives used inside Arrow batches.

A batch of texts becomes one array of code points with a separator
between texts, so that words, substrings and n-grams of all its texts are
hashed by a few array operations instead of a loop over characters.
Hashes are 64-bit polynomial sums, which give any substring's hash from
two prefix sums, followed by a bit mixer. They only propose what may be
equal: some long patterns of two letters collide. Digests decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SEPARATOR = "\n"


def chunks(texts: list[str | None], most_chars: int = 200_000) -> Iterator[slice]:
    """Slices of ``texts`` holding about ``most_chars`` each (one text at least), which bounds the arrays below."""
    begin = held = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if held and held + n > most_chars:
            yield slice(begin, i)
            begin, held = i, 0
        held += n
    if begin < len(texts):
        yield slice(begin, len(texts))


def text_parts(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[tuple[np.ndarray, list[str]]]:
    """``doc_id`` and ``text`` of all rows, part by part, null texts as empty ones.

    Only a few rows of a batch are Python strings at a time, which take up to four times the room they have in Arrow.
    """
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            some = batch.slice(begin, rows)
            ids, texts = some.column("doc_id").to_numpy(zero_copy_only=False), [t or "" for t in some.column("text").to_pylist()]
            for part in chunks(texts):
                yield ids[part], texts[part]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by a separator, and the offset of each text (one more at the end)."""
    joined = SEPARATOR.join(texts) + SEPARATOR if texts else ""
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    return points, np.concatenate([[0], np.cumsum(sizes)])


def digests(contents: Iterable[bytes]) -> np.ndarray:
    """128-bit digest of each content as two integers; equal digests mean equal contents."""
    joined = b"".join(hashlib.blake2b(c, digest_size=16).digest() for c in contents)
    return np.frombuffer(joined, dtype=np.int64).reshape(-1, 2)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixer."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    if size:
        out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, size: int) -> np.ndarray:
    """``base`` to the powers 0 to size-1, modulo 2**64."""
    return _powers(int(base), 1 << max(10, int(size).bit_length()))[:size]


class SubstringHashes:
    """Hash of any substring of ``values`` from prefix sums; equal substrings have equal hashes at any place."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=self.sums[1:])
        self.inverse = powers(BASE_INVERSE, n + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))


@lru_cache(maxsize=1)
def word_table() -> np.ndarray:
    """For each code point, whether it is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), dtype=bool, count=0x110000)


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@lru_cache(maxsize=1)
def upper_table() -> np.ndarray:
    """For each code point, whether it is a capital letter."""
    return np.fromiter((chr(c).isupper() for c in range(0x110000)), dtype=bool, count=0x110000)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def word_hashes(texts: list[str], letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters and digits, lower case) and each text's offset among them.

    With ``letters``, only so many first letters of each word count.
    """
    points, offsets = code_points([t.lower() for t in texts])
    begin, end = runs(word_table()[points])
    last = end if letters is None else np.minimum(end, begin + letters)
    return SubstringHashes(points).of(begin, last), np.searchsorted(begin, offsets)


def wording_digests(texts: list[str]) -> np.ndarray:
    """Digest of each text's words (see above) in order; a text without words is digested as it is."""
    points, offsets = code_points([t.lower() for t in texts])
    letters = word_table()[points]
    # One separator stays after each word.
    kept = letters | np.concatenate([[False], letters[:-1]])
    single = np.where(letters, points, ord(SEPARATOR))[kept]
    ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return digests(single[a:b].tobytes() if b > a else t.encode("utf-8", "surrogatepass")
                   for t, a, b in zip(texts, ends[:-1], ends[1:]))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, and each text's offset among them.

    A text with fewer words has one shingle of all its words, a text without words none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text_of = np.repeat(np.arange(len(counts)), made)
    begins = np.concatenate([[0], np.cumsum(made)])
    first = offsets[text_of] + np.arange(begins[-1]) - begins[text_of]
    last = np.minimum(first + width, offsets[text_of + 1])
    out = np.zeros(len(first), dtype=np.uint64)
    for i in range(width):
        at = first + i
        inside = at < last
        out[inside] = mix(out[inside] + words[at[inside]] + np.uint64(i + 1))
    return out, begins


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; an empty range gives zero."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), dtype=values.dtype), np.cumsum(values, axis=0)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
