"""Hashes of the tokens of a text, computed with numpy for a whole text at a time."""

from __future__ import annotations

import numpy as np

_CHARACTERS = list(map(chr, range(1 << 16)))
#: Kinds of characters by code point; the last entry stands for all beyond the table. 0 separates.
#: Here tokens are runs of letters, digits and ``_`` (1), and runs of marks (2).
WORDS_AND_MARKS = np.array(
    [0 if c.isspace() else 1 if c.isalnum() or c == "_" else 2 for c in _CHARACTERS] + [1], np.uint8
)
#: Here tokens are what stands between ASCII blanks.
BETWEEN_BLANKS = np.array([c not in " \t\n\x0b\x0c\r" for c in _CHARACTERS] + [True], np.uint8)

#: An odd base, so that its powers can be divided by modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


_UP, _DOWN = _powers(_BASE, 1 << 18), _powers(_UNBASE, 1 << 18)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads each hash's entropy over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def token_hashes(text: str, kinds: np.ndarray) -> np.ndarray:
    """Hashes of a text's tokens in order; a token is a run of characters of one kind.

    A running sum over the characters gives each token's polynomial hash as a
    difference of two sums, so no Python code runs per token.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    own = np.concatenate([[0], kinds[np.minimum(codes, 1 << 16)], [0]])
    change = own[1:] != own[:-1]
    starts = np.flatnonzero(change & (own[1:] != 0))
    ends = np.flatnonzero(change & (own[:-1] != 0))
    short = len(codes) <= len(_UP)
    up = _UP if short else _powers(_BASE, len(codes))
    down = _DOWN if short else _powers(_UNBASE, len(codes))
    values = up[: len(codes)] * (codes + np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def run_hashes(words: np.ndarray, run: int) -> np.ndarray:
    """A hash for each run of words, of a text given as word hashes."""
    n = max(0, len(words) - run + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(run):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(hashes).view(np.int64)


def running_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`span_hashes` needs to hash any span of ``hashes`` in one step."""
    n = len(hashes) + 1
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_UNBASE, n))
    return np.insert(np.cumsum(up[: n - 1] * hashes, dtype=np.uint64), 0, 0), down


def span_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hashes of the spans of ``size`` elements at ``starts``; equal spans and seeds give equal hashes."""
    total, down = sums
    return mixed((total[starts + size] - total[starts]) * down[starts] + np.uint64(seed)).view(np.int64)
