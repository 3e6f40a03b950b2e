"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import hashlib
import re

import numpy as np

_rng = np.random.default_rng(20240229)
_POSITION = _rng.integers(1, 2**63, 5, dtype=np.uint64) | np.uint64(1)  # one factor per word of a shingle
_LONGEST = 64  # bytes of a word that have values of their own in the table
_VALUES = _rng.integers(0, 2**64, _LONGEST * 256, dtype=np.uint64)  # one for each place in a word and byte
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_hashes(text: bytes, piece: int = 1 << 20) -> np.ndarray:
    """64-bit hashes of the words of a text: the values of their bytes by place, combined by XOR.

    Long texts are taken in pieces of whole words.
    """
    out, at = [np.empty(0, dtype=np.uint64)], 0
    while at < len(text):
        cut = _SPACE.search(text, at + piece) if at + piece < len(text) else None
        part = text[at : cut.start() if cut else len(text)]
        at += max(len(part), 1)
        data = np.frombuffer(part, dtype=np.uint8)
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begin, end = edges[::2], edges[1::2]
        if not len(begin):
            continue
        length = end - begin
        first = np.cumsum(length) - length
        letters = data[inside]
        place = np.arange(len(letters)) - np.repeat(first, length)
        found = np.bitwise_xor.reduceat(_VALUES[np.minimum(place, _LONGEST - 1) * 256 + letters], first)
        for i in np.flatnonzero(length > _LONGEST):
            found[i] = int.from_bytes(hashlib.blake2b(part[begin[i] : end[i]], digest_size=8).digest(), "little")
        out.append(found)
    return np.concatenate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a text. Letters A to Z are lower-cased; words end at ASCII white space.

    A text of fewer than ``width`` words (five at most) has its whole word sequence as one shingle;
    without words there is none.
    """
    h = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(h):
        return h
    n = max(1, len(h) - width + 1)
    total = np.full(n, len(h) if len(h) < width else 0, dtype=np.uint64)
    for i in range(min(width, len(h))):
        total += h[i : i + n] * _POSITION[i]
    total = np.sort(_mixed(total))
    return total[np.append(True, total[1:] != total[:-1])]


def set_hash(found: np.ndarray) -> bytes | None:
    """A digest of a whole set; None for the empty one."""
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
