"""Words of many texts at once, as 64-bit hashes, straight from Arrow's buffers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
STEM = 5
_RANDOM = np.random.default_rng(20240229)
_SIGNS = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse

#: Bytes between words: white space alone, or everything in ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    text: np.ndarray  # index of the word's text in the column
    start: np.ndarray  # first byte, in the column's data
    end: np.ndarray
    hash: np.ndarray
    stem: np.ndarray  # hash of the first STEM bytes


def fold_case(values: np.ndarray) -> np.ndarray:
    """A table over bytes in which A-Z have the values of a-z."""
    values = values.copy()
    values[65:91] = values[97:123]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def text_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts and ends in them; a NULL has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """The words of texts that lie in `data` at `bounds`, hashed without regard to the case of A-Z."""
    signs = fold_case(_SIGNS)
    powers = inverse = np.zeros(0, np.uint64)
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data):  # on to the end of a word
            found = np.flatnonzero(separators[data[end:end + BLOCK]])
            if len(found):
                end += int(found[0])
                break
            end = min(end + BLOCK, len(data))
        block = data[at:end]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = ~separators[block]
        cuts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end, "right")] - at
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        inner = cuts[(cuts > 0) & (cuts < len(block))]
        first[inner] = inside[1:-1][inner]
        last[inner - 1] = inside[1:-1][inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(block) > len(powers):
            size = max(min(BLOCK + BLOCK // 8, len(data)), len(block))
            powers, inverse = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(signs[block] * powers[:len(block)], out=sums[1:])
        stems = np.minimum(starts + STEM, ends)
        parts.append((starts + at, ends + at, *(mix((sums[to] - sums[starts]) * inverse[starts]) for to in (ends, stems))))
        at = end
    kinds = (np.int64, np.int64, np.uint64, np.uint64)
    start, end, hashes, stems = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, k) for k in kinds)
    return Words(np.searchsorted(bounds, start, "right") - 1, start, end, hashes, stems)


def total_by(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """The sum of `values` in each group."""
    return np.bincount(group, values, groups)
