"""Words and word n-grams of whole texts, as numpy arrays over Arrow batches.

Texts are handled in blocks of a few hundred kilobytes, so memory does not depend on
the number of rows in a batch; only a single text longer than a block makes a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that end a word: blanks and control white space.
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, *range(9, 14)]] = True

#: Bytes that end a word of letters and digits: every ASCII byte but 0-9 and a-z (after lower-casing).
#: Bytes from 128 belong to other letters and count as part of a word.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:128] = True
PUNCTUATION[48:58] = False
PUNCTUATION[97:123] = False

#: Masks that keep the first 0 to 8 bytes of a little-endian number.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def packed(x: np.ndarray) -> bytes:
    """An array in few bytes: like bytes of its numbers lie together and compress well."""
    return pa.compress(x.view(np.uint8).reshape(len(x), -1).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers of ``packed``."""
    size = np.dtype(kind).itemsize
    raw = pa.decompress(data, n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, n).T).view(kind).ravel()


@dataclass
class Words:
    """The words of a block of texts, in order.

    ``row`` holds each word's text (counted from 0 in the block), ``start`` and
    ``end`` its byte range in ``data``, the lower-cased texts one after another
    (``raw``: as they are);
    ``text_start`` the byte at which each text begins, with the total at the end.
    """

    data: np.ndarray
    text_start: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    raw: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.text_start) - 1

    def first(self) -> np.ndarray:
        """Index of each text's first word, with the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.texts + 1))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        length = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from each byte on
        h = length.astype(np.uint64)
        left, at = np.arange(len(length)), 0
        while len(left):
            part = eight[self.start[left] + at] & _KEEP[np.minimum(length[left] - at, 8)]
            h[left] = mix(h[left] ^ part)
            at += 8
            left = left[length[left] > at]
        return h

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def split(texts: pa.Array, breaks: np.ndarray) -> Words:
    """Words of an Arrow string array; null texts have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    raw, data = data, LOWER[data]
    text_start = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A text's end also ends a word that the next text would continue.
    joint = text_start[1:-1]
    joint = np.unique(joint[(joint > 0) & (joint < len(data))])
    joint = joint[(inside[joint] == 1) & (inside[joint + 1] == 1)]
    if len(joint):
        start, end = np.sort(np.append(start, joint)), np.sort(np.append(end, joint))
    row = np.searchsorted(text_start, start, side="right") - 1
    return Words(data, text_start, row, start, end, raw)


def blocks(batches: Iterable[pa.RecordBatch], column: str,
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``block_bytes``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(length, dtype=np.int64) // block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(int(a), int(b - a))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``n`` words; a text of fewer words gives its whole sequence once."""
    h, first = words.hashes(), words.first()
    count = np.diff(first)
    padded = np.append(h, np.zeros(n, np.uint64))
    total = h
    for k in range(1, n):
        total = mix(total) + padded[k:k + len(h)]
    whole = np.zeros(len(h) + 1, bool)
    whole[:-1] = True
    some = count > 0
    for k in range(1, n):
        whole[np.maximum(first[1:] - k, first[:-1])[some]] = False  # too near the text's end
    short = np.flatnonzero((count > 0) & (count < n))
    for i in short:
        a, b = first[i], first[i + 1]
        whole[a] = True
        total[a] = h[a]
        for k in range(a + 1, b):
            total[a:a + 1] = mix(total[a:a + 1]) + h[k:k + 1]
        total[a:a + 1] += np.uint64(b - a)
    whole = whole[:-1]
    return words.row[whole], mix(total[whole])
