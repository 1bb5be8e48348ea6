"""Word shingles of whole text columns, hashed in bulk.

Words are hashed straight from the UTF-8 bytes of a column with array
arithmetic, so a batch costs a few passes over its bytes and no Python loop
over words. Hashes are 64 bits wide: two different shingles of one pair of
documents meet with a probability of about 1e-12.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd multipliers, so that they have an inverse modulo 2**64.
BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
WORD_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes of text hashed at once; a longer single text is hashed whole.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BYTE_VALUE = mixed(_FOLDED + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, count: int) -> np.ndarray:
    """As :func:`_powers`, kept for the usual sizes."""
    return _powers(base, SLICE_BYTES)[:count] if count <= SLICE_BYTES else _powers.__wrapped__(base, count)


INVERSE_STEP = pow(int(BYTE_STEP), -1, 1 << 64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of each word of a byte array.

    Words are runs of anything but ASCII white space; A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    edges = np.concatenate([[0] * (not space[0]), edges, [len(data)] * (not space[-1])]).astype(np.int64)
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(int(BYTE_STEP), len(data)), out=sums[1:])
    scale = powers(INVERSE_STEP, len(data))[starts]
    return starts, mixed((sums[ends] - sums[starts]) * scale + (ends - starts).astype(np.uint64))


def shingle_hashes(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The shingle hashes of each text in order, repeats included.

    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle; a null text or one without words has none.
    """
    held, size = [], 0
    for text in texts:
        raw = text.as_buffer()
        raw = b"" if raw is None else raw
        if held and size + len(raw) >= SLICE_BYTES:
            yield from _slice_hashes(held, words)
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield from _slice_hashes(held, words)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; see :func:`shingle_hashes`."""
    for hashes in shingle_hashes(texts, words):
        hashes = np.sort(hashes)
        if len(hashes) > 1:
            hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        yield hashes


def _slice_hashes(texts: list, words: int) -> Iterator[np.ndarray]:
    starts, hashes = word_hashes(np.frombuffer(b"\n".join(texts), dtype=np.uint8))
    first_byte = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first_word = np.searchsorted(starts, first_byte).tolist()
    combined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        combined = combined * WORD_STEP + hashes[k : k + len(combined)]
    combined = mixed(combined)
    for a, b in zip(first_word[:-1], first_word[1:], strict=True):
        if b - a >= words:
            yield combined[a : b - words + 1]
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                whole = whole * WORD_STEP + hashes[k : k + 1]
            yield mixed(whole)
        else:
            yield combined[:0]
