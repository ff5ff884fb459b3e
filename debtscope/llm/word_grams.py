"""Words and runs of words as 64-bit hashes, for use inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. With 64 bits, even a hundred billion different runs hardly ever share a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses no bits


class WordHashes(dict):
    """Hashes words, and remembers the frequent ones; emptied when it has grown large."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * FACTOR
    return values ^ (values >> np.uint64(32))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words, by its first word; none if there are fewer words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    grams, length, power = words, 1, FACTOR  # the power that goes with the length
    with np.errstate(over="ignore"):
        for bit in bin(n)[3:]:  # twice as long each time, and one word more where the bit is set
            grams = grams[:-length] * power + grams[length:]
            length, power = 2 * length, power * power
            if bit == "1":
                grams = grams[:-1] * FACTOR + words[length:]
                length, power = length + 1, power * FACTOR
    return mixed(grams)


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    length = 1
    while 2 * length <= width:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    return np.minimum(values[: len(values) - (width - length)], values[width - length :])


def in_portions(values: pa.Array, size: int = 1_000_000) -> Iterator[list]:
    """The values of a column as lists whose texts have about ``size`` characters at most, or one value."""
    some, total = [], 0
    for value in values:
        value = value.as_py()
        if some and total + len(value or "") > size:
            yield some
            some, total = [], 0
        some.append(value)
        total += len(value or "")
    if some:
        yield some
