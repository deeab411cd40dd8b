"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than ASCII white space (tab, line feed, vertical
tab, form feed, carriage return, blank).  Texts are read as one buffer of UTF-8
bytes in pieces of fixed size, so neither a long text nor a long word needs more
memory than its hashes.  Hashes depend on the words alone: every task on every
machine gives equal words equal hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CODE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
CODE[SPACE] = 0


@dataclass
class Words:
    """``hashes`` of all words; text ``d`` has those from ``first[d]`` to ``first[d + 1]``.

    ``start`` and ``length`` give each word's bytes in ``data``, ``bounds`` those of the texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    length: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; ``lower`` reads A-Z as a-z.  A null text has no words."""
    data, bounds = text_bytes(texts)
    up, down = (powers(base, min(PIECE, len(data))) for base in (BASE, INVERSE))
    starts, sums, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    after_space, scale, step = True, 1, pow(int(BASE), PIECE, 1 << 64)
    for at in range(0, len(data), PIECE):
        piece = data[at : at + PIECE]
        space = SPACE[piece]
        begins = np.empty(len(piece), bool)
        begins[0], begins[1:] = after_space, space[:-1]
        inside = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, at + len(piece))]
        begins[inside - at] = True
        begins &= ~space
        after_space = bool(space[-1])
        value = CODE[LOWER[piece] if lower else piece] * up[: len(piece)]
        value *= np.uint64(scale)
        scale = scale * step % (1 << 64)
        new = np.flatnonzero(begins)
        head = new[0] if len(new) else len(piece)
        if head and len(sums[-1]):  # the piece begins within a word
            sums[-1][-1:] += value[:head].sum(dtype=np.uint64)
            lengths[-1][-1] += head - np.count_nonzero(space[:head])
        if len(new):
            starts.append(new + at)
            sums.append(np.add.reduceat(value, new))
            lengths.append(np.add.reduceat((~space).astype(np.int64), new))
    start, total = np.concatenate(starts), np.concatenate(sums)
    back = powers(np.uint64(pow(step, -1, 1 << 64)), len(data) // PIECE + 1)
    total *= down[start % PIECE]
    total *= back[start // PIECE]
    return Words(mix(total), np.searchsorted(start, bounds), start, np.concatenate(lengths), data, bounds)


def prefix_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``span_hashes`` gets the hash of any run of words."""
    n = len(hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, n)[:n], out=sums[1:])
    return sums, powers(INVERSE, n + 1)


def span_hashes(sums: tuple[np.ndarray, np.ndarray], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from ``begin`` to before ``end``, whatever stands around them."""
    total, back = sums
    return mix((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words."""
    begin = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(prefix_sums(hashes), begin, begin + size)
