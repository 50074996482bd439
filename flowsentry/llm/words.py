"""Words of Arrow string columns as 64-bit hashes, computed on whole buffers with NumPy.

A word is a maximal run of ASCII letters, digits and non-ASCII characters; ASCII
letters compare in lower case. Texts are read straight from the column's UTF-8
buffer, so no Python string is made per document or word.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa



class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value under which each is hashed."""
    inside: np.ndarray
    values: np.ndarray


#: Texts are hashed in blocks whose arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 16
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)

WORDS = Alphabet((_BYTES >= 0x80) | _UPPER | (_BYTES >= 0x61) & (_BYTES <= 0x7A) | (_BYTES >= 0x30) & (_BYTES <= 0x39),
                 _BYTE_VALUE[np.where(_UPPER, _BYTES + 32, _BYTES)])
#: Whatever stands between blanks and line breaks, letter case kept.
CHUNKS = Alphabet(~np.isin(_BYTES, list(b" \t\n\r")), _BYTE_VALUE)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


class Words(NamedTuple):
    """Words of consecutive texts: hash, byte range in ``data``, and the first word of each text."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per text and a closing one


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the text offsets of a string column; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(at):
        return whole[:0], np.zeros(1, np.int64)
    return whole[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` text bytes; a longer text stands alone."""
    _, at = buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def hash_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet = WORDS) -> Words:
    """Find and hash the words of texts given by ``offsets`` into ``data``.

    Works in blocks that end between words, so temporary memory stays bounded
    whatever the length of a text. Words never span two texts.
    """
    hashes, starts, ends = [], [], []
    inverse, table = pow(_BASE, -1, 1 << 64), alphabet.inside.tobytes()
    total, places = np.zeros(1, np.uint64), np.zeros(0, np.intp)
    lo, n = 0, len(data)
    while lo < n:
        size, end = BLOCK_BYTES, 0
        while not end:  # a word longer than the block takes a larger one
            marks = data[lo:lo + size].tobytes().translate(table)
            end = len(marks) if lo + size >= n else marks.rfind(0) + 1
            size *= 2
        inside = np.frombuffer(marks, bool, end)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        s, e = edges[::2], edges[1::2]
        cuts = offsets[np.searchsorted(offsets, lo, "right"):np.searchsorted(offsets, lo + end, "left")] - lo
        cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
        if len(cuts):
            s, e = np.insert(s, np.searchsorted(s, cuts), cuts), np.insert(e, np.searchsorted(e, cuts), cuts)
        if len(places) < end:
            total, places = np.zeros(end + 1, np.uint64), np.zeros(end, np.intp)
        places[:end] = data[lo:lo + end]
        upto = total[1:end + 1]
        np.take(alphabet.values, places[:end], out=upto, mode="clip")
        upto *= powers(_BASE, end)
        np.cumsum(upto, out=upto)
        hashes.append(mix((total[e] - total[s]) * powers(inverse, end)[s]))
        starts.append(s + lo)
        ends.append(e + lo)
        lo += end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    starts_all = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts_all, np.concatenate(ends),
                 np.searchsorted(starts_all, offsets, "left"))


def hash_column(column: pa.Array, alphabet: Alphabet = WORDS) -> Words:
    return hash_words(*buffers(column), alphabet)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of start, start + 1, ... for each start and length."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first run of each text.

    A text with fewer words, but at least one, has one run: all its words.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    begin = ranges(first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(at[-1], np.uint64)
    weight = powers(0xD6E8FEB86659FD93, size + 1)
    for k in range(size):
        part = h[np.minimum(begin + k, max(len(h) - 1, 0))] * weight[k] if len(h) else out
        out += np.where(k < length, part, np.uint64(0))
    return mix(out + length.astype(np.uint64)), at
