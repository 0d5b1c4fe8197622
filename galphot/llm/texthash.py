"""Vectorised word hashing for batches of texts (NumPy, used inside Spark tasks).

A word is a maximal run of bytes other than space and 0x09 to 0x0D in the
UTF-8 text. UTF-8 never uses those bytes inside a longer character, so this is
the same as splitting the text at those code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Texts are processed in groups of about this many bytes, to stay in cache.
CHUNK_BYTES = 1 << 19


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every span, equal for equal contents."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=sums[1:], dtype=np.uint64)
    return mix64((sums[ends] - sums[starts]) * powers(INVERSE, len(codes) + 1)[starts])


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about `limit` bytes; a longer text is alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, word starts, word ends, first word of each text and the total)."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = IS_SPACE[joined]
    edges = np.diff(space.view(np.int8), prepend=np.int8(1))
    starts = np.flatnonzero(edges == -1)
    ends = np.flatnonzero(edges == 1)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return joined, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the first word of each text and the total."""
    joined, starts, ends, first = word_spans(texts)
    return span_hashes(BYTE_CODES[joined], starts, ends), first


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, ascending, of one text's runs of `size` words; a shorter
    text is one shingle; a text without words has none."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    out = np.full(n - width + 1, width, dtype=np.uint64)
    for j in range(width):
        out = out * BASE + words[j:n - width + 1 + j]
    return np.unique(mix64(out))


def shingle_sets(texts: list[str | None], size: int, lower: bool = True) -> Iterator[np.ndarray]:
    """The shingle set of each text in turn. `lower` folds A to Z only."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    if lower:
        raw = [t.lower() for t in raw]
    for a, b in chunks(raw):
        words, first = word_hashes(raw[a:b])
        for i in range(b - a):
            yield shingle_hashes(words[first[i]:first[i + 1]], size)
