"""Vectorised hashing of words and word shingles, for use inside Spark tasks.

Hashes depend on the text alone, so all executors agree on them. A word is a
run of letters and digits of any script, compared without case.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SEGMENT = 1 << 17

# ASCII letters and digits, and every byte of a character beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[128:] = True
IS_WORD[[c for c in range(128) if chr(c).isalnum()]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_STEP, _SEGMENT + 1), _powers(_STEP_INVERSE, _SEGMENT + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, byte after the last) of each word of the lower-cased UTF-8 text."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(IS_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        # One segment of whole words at a time keeps the work in the cache.
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _SEGMENT, "right")))
        lo, hi = int(starts[first]), int(ends[last - 1])
        long_word = hi - lo > _SEGMENT
        up = _powers(_STEP, hi - lo) if long_word else _POWERS[: hi - lo]
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
        s, e = starts[first:last] - lo, ends[first:last] - lo
        down = np.ones(1, np.uint64) if long_word else _INVERSES[s]
        hashes[first:last] = (total[e] - total[s]) * down
        first = last
    return mix(hashes), starts, ends


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of `size` words; a shorter text is one shingle, no words give none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : i + n]
    return mix(total)


def labelled(values: np.ndarray) -> np.ndarray:
    """Make repeated values distinct: all but the first take in their occurrence number."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return values
    at = np.arange(len(values))
    earlier = (at - np.maximum.accumulate(np.where(new, at, 0)))[~new].astype(np.uint64)
    out = values.copy()
    out[order[~new]] = mix(ranked[~new] + earlier * _STEP)
    return out


def longest_chain(values: np.ndarray) -> np.ndarray:
    """Indices of a longest increasing subsequence."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    tails: list[int] = []
    ends: list[int] = []
    before = np.empty(len(values), np.int64)
    for i, v in enumerate(values.tolist()):
        k = bisect_left(tails, v)
        before[i] = ends[k - 1] if k else -1
        if k == len(tails):
            tails.append(v)
            ends.append(i)
        else:
            tails[k], ends[k] = v, i
    chain, i = [], ends[-1]
    while i >= 0:
        chain.append(i)
        i = int(before[i])
    return np.array(chain[::-1])
