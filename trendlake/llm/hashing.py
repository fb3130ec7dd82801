"""Hash the words of a text with numpy, a few array operations per text.

Used inside Arrow functions, where a Python call per word would dominate the run time.
"""

from __future__ import annotations

import numpy as np

# An odd multiplier for the polynomial hash, and the size of the slices a text is hashed in.
BASE = 0x9E3779B97F4A7C15
SLICE = 1 << 16

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

# Byte tables that lower-case A-Z and turn every separator into a space. The first
# separates at ASCII white space only, the second at everything in ASCII but letters
# and digits; bytes of non-ASCII characters always belong to words.
SPACED = bytes(32 if b in b" \t\n\x0b\x0c\r" else _LOWER.get(b, b) for b in range(256))
ALPHANUMERIC = bytes(_LOWER.get(b, b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str | None, table: bytes) -> bytes:
    """UTF-8 bytes of a text, lower-cased and separated by ``table``; NULL is empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(table)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    if base not in _powers_of:
        factors = np.full(SLICE + 2, base, np.uint64)
        factors[0] = 1
        _powers_of[base] = np.multiply.accumulate(factors)
    return _powers_of[base]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``data``, whose words are separated by spaces.

    With sums of byte * BASE**position up to every position, a word's hash is the difference
    of two sums divided by BASE to the power of its start. Texts are hashed in slices
    that end between words, so memory does not grow with the text; a single word longer
    than a slice gets a slice of parts, combined in order.
    """
    found, start = [], 0
    while start < len(data):
        end = len(data)
        if end - start > SLICE:
            end = data.rfind(b" ", start, start + SLICE) + 1
            if end <= start:
                word_end = data.find(b" ", start)
                word = data[start:word_end if word_end >= 0 else len(data)]
                parts = np.concatenate([_slice_hashes(word[i:i + SLICE]) for i in range(0, len(word), SLICE)])
                found.append(sequence_hashes(parts, len(parts)))
                start += len(word)
                continue
        found.append(_slice_hashes(data[start:end]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _slice_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(b" " + data + b" ", np.uint8)
    inside = codes != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((codes + np.uint8(1)) * _powers(BASE)[:len(codes)])
    return mixed((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 2 ** 64))[starts])


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, in order; none if there are fewer."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * np.uint64(BASE) + hashes[offset:offset + count]
    return mixed(total)
