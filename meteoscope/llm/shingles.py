"""Word shingle sets of texts as 64-bit hashes, computed with numpy inside tasks.

Words are maximal runs of anything but ASCII white space, compared with A-Z lowered.
A text's shingle set holds the hash of every window of ``width`` consecutive words; a
text with fewer words has one shingle, its whole word sequence; a text without words
(or a null) has none.
"""

from __future__ import annotations

import string

import numpy as np

PIECE = 1 << 20
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\x0b\x0c\r",
                         string.ascii_lowercase.encode() + b"     ")
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse, for positions below ``n``."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, PIECE // 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def word_hashes(text: str | None, bytes_as: bytes = _PLAIN) -> np.ndarray:
    """A hash for each word of the text, in order; ``bytes_as`` maps its bytes beforehand."""
    data = (text or "").encode().translate(bytes_as)
    out, at = [], 0
    while at < len(data):
        # Pieces end at white space, so memory stays bounded for very long texts.
        end = len(data)
        if end - at > PIECE:
            end = data.rfind(b" ", at, at + PIECE) + 1 or data.find(b" ", at) + 1 or end
        letters = np.frombuffer(data, np.uint8, end - at, at)
        power, inverse = _powers_up_to(len(letters) + 1)
        edges = np.flatnonzero(np.diff(letters != 32, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum((letters + np.uint64(1)) * power[: len(letters)], out=sums[1:])
        out.append(_mixed((sums[last] - sums[first]) * inverse[first]))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes (uint64) of one text."""
    words = word_hashes(text)
    span = min(width, len(words))
    if not span:
        return words
    last = len(words) - span + 1
    out = words[:last]
    for i in range(1, span):
        out = _mixed(out * np.uint64(_BASE) + words[i : last + i])
    out = np.sort(out)
    return out[np.concatenate(([True], out[1:] != out[:-1]))]
