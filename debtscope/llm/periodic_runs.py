"""Finding stretches of text that repeat themselves with a fixed period, and removing the repeats.

A run is a stretch of words that equal the words one period before them, for two periods or more.
Comparing all words at all distances would take too long, so distances are proposed:

* At each scale t = 2, 4, 8, ..., a hash of every t words selects positions: those where it is smallest
  within t places, at either end. What is selected depends on the next 2t words alone, so if a run
  has a period of 3t or so, it holds two selected positions one period apart, with equal words after them.
* Stretches with a period of t/3 or less would be selected everywhere, so they are left out. They are runs
  too, known from smaller scales, and where they end and how they meet proposes the distances that
  selected positions then miss.

Every proposal is checked by extending it as far as the words agree. Words count by 64-bit hashes. The
documents of a batch are searched together, each as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtscope.llm.word_grams import FACTOR, WordHashes, in_portions, mixed

SHORTEST = 12  # words of a run
DIRECT = 4  # periods up to this are found by comparing neighbours
NEVER = np.uint64(2**64 - 1)


class Runs:
    """(start, end, period) of runs, sorted, and each stretch with its smallest period only."""

    def __init__(self):
        self.start, self.end, self.period = (np.empty(0, np.int64) for _ in range(3))

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Add those of the stretches that hold two periods or more."""
        long = end - start >= 2 * period
        start, end, period = start[long], end[long], period[long]
        start, end, period = (np.concatenate(pair) for pair in ((self.start, start), (self.end, end), (self.period, period)))
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        self.start, self.end, self.period = start[new], end[new], period[new]

    def where(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.start[chosen], self.end[chosen], self.period[chosen]


def joined(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hashes of twice as many words, from those of ``length`` words; places too near the end equal no others."""
    out = mixed(np.arange(len(hashes), dtype=np.uint64) + np.uint64(length << 40))
    if len(hashes) > length:
        out[:-length] = mixed(hashes[:-length] * FACTOR + hashes[length:])
    return out


def agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int, enough: np.ndarray | None = None) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on (``step`` 1), or before them (``step`` -1).

    Counting may stop at ``enough``.
    """
    found, total = np.zeros(len(a), np.int64), len(levels[0])
    for level in range(len(levels) - 1, -1, -1):
        length, open_ = 1 << level, np.arange(len(a)) if enough is None else np.flatnonzero(found < enough)
        while len(open_):
            at, other = (x[open_] + step * found[open_] - (length if step < 0 else 0) for x in (a, b))
            inside = (at >= 0) & (other + length <= total)
            same = inside & (levels[level][np.maximum(at, 0)] == levels[level][np.minimum(np.maximum(other, 0), total - 1)])
            open_ = open_[same]
            found[open_] += length
            if enough is not None:
                open_ = open_[found[open_] < enough[open_]]
            if level + 1 < len(levels):  # twice this length did not agree
                break
    return found


def selected(hashes: np.ndarray, scale: int, runs: Runs) -> np.ndarray:
    """The places whose hash, or the one ``scale`` places on, is the smallest between the two."""
    start, end, _ = runs.where((3 * runs.period <= scale) & (runs.end - runs.start >= scale))
    inside = start < len(hashes)
    steps = np.bincount(start[inside], minlength=len(hashes) + 1)
    steps -= np.bincount(np.minimum(end[inside] - scale + 1, len(hashes)), minlength=len(hashes) + 1)
    least = values = np.where(np.cumsum(steps[:-1]) > 0, NEVER, hashes)
    width = 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    first, last = values[: len(values) - scale], values[scale:]
    least = np.minimum(least[: len(first)], last)
    return np.flatnonzero((least != NEVER) & ((least == first) | (least == last)))


def equal_contexts(places: np.ndarray, contexts: np.ndarray, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of selected places with the same words after them, ``nearest`` to ``farthest`` apart."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    at, apart = [places[:0]], [places[:0]]
    for lag in range(1, len(places)):
        distance = places[lag:] - places[:-lag]
        near = (contexts[lag:] == contexts[:-lag]) & (distance <= farthest)
        if not near.any():
            break
        near &= distance >= nearest
        at.append(places[:-lag][near])
        apart.append(distance[near])
    return np.concatenate(at), np.concatenate(apart)


def between_periodic_regions(levels: list[np.ndarray], runs: Runs, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) proposed by regions of one small period, at least ``nearest`` long.

    Either two regions end that far apart, or one begins before the other has ended. Then the distances
    that bring their words into step count.
    """
    start, end, period = runs.where((3 * runs.period <= nearest) & (runs.end - runs.start >= nearest) & (runs.start < len(levels[0])))
    order = np.lexsort((end, period))
    start, end, period = start[order], end[order], period[order]
    at, apart = [start[:0]], [start[:0]]
    for lag in range(1, len(start)):
        near = (period[lag:] == period[:-lag]) & (end[lag:] - end[:-lag] <= farthest)
        if not near.any():
            break
        near &= end[lag:] - end[:-lag] >= nearest
        at.append(end[:-lag][near] - 1)
        apart.append((end[lag:] - end[:-lag])[near])

    def phase(region: int) -> int:
        """Where the region's words have their smallest hash, which is once in a period."""
        level = levels[int(period[region] - 1).bit_length()]
        return int(start[region] + level[start[region] : start[region] + period[region]].argmin())

    for one in np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1])).tolist():
        step = int(period[one])
        first = nearest + (phase(one + 1) - phase(one) - nearest) % step
        distances = np.arange(first, min(farthest, end[one] - start[one], end[one + 1] - start[one + 1]) + 1, step)
        at.append(np.maximum(start[one], start[one + 1] - distances))
        apart.append(distances)
    return np.concatenate(at), np.concatenate(apart)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> Runs:
    """All runs of ``SHORTEST`` words or more, and some shorter ones.

    ``words`` holds the words' hashes, document by document, the longest first, and after each document
    a value that occurs only once. ``lengths`` are those of the documents, less that value.
    """
    runs = Runs()
    for period in range(1, DIRECT + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= 4
        runs.add(start[long], end[long], np.full(int(long.sum()), period))
    levels, scale, ends = [words, joined(words, 1)], 2, np.cumsum(lengths + 1)
    while True:
        nearest, farthest = 3 * scale - 1, 6 * scale - 2
        documents = int(np.searchsorted(-lengths, -2 * nearest, side="right"))  # others are too short for such periods
        if not documents:
            return runs
        levels = [level[: ends[documents - 1]] for level in levels]
        levels.append(joined(levels[-1], scale))
        places = selected(levels[-2], scale, runs)
        at, apart = equal_contexts(places, levels[-1][places], nearest, farthest)
        runs.add(*extended(levels, at, apart))
        runs.add(*extended(levels, *between_periodic_regions(levels, runs, nearest, farthest)))
        scale *= 2


def extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of the stretches around places that agree with those one period on.

    A place that is reached from the one before it belongs to the same stretch, which is walked once.
    """
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    gap = np.append(np.where(period[1:] == period[:-1], at[1:] - at[:-1], len(levels[0])), len(levels[0]))[: len(at)]
    after = agreement(levels, at, at + period, 1, gap)
    last = after < gap
    first = np.append(True, last[:-1])[: len(at)]
    start = at[first] - agreement(levels, at[first], at[first] + period[first], -1)
    return start, (at + after + period)[last], period[last]


def search(texts: list[str], hashes: WordHashes, shortest: int) -> Iterator[tuple[int, list[np.ndarray], str]]:
    """For each text: its number of words, its runs as (starts, lengths, periods), and the words that no run repeats."""
    documents = [text.encode().split() for text in texts]
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths[order] + 1)
    words = np.empty(ends[-1], np.uint64)
    words[ends - 1] = mixed(np.arange(len(ends), dtype=np.uint64) + FACTOR)
    starts = np.empty(len(order), np.int64)
    starts[order] = ends - lengths[order] - 1
    for document, start in zip(documents, starts.tolist()):
        words[start : start + len(document)] = hashes.of(document)
    runs = find_runs(words, lengths[order])
    start, end, period = runs.where(runs.end - runs.start >= np.maximum(shortest, 2 * runs.period))
    dropped = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    dropped = np.cumsum(dropped) > 0
    by_start = np.lexsort((period, start))
    start, end, period = start[by_start], end[by_start], period[by_start]
    for document, begin in zip(documents, starts.tolist()):
        low, high = np.searchsorted(start, [begin, begin + len(document) + 1])
        kept = document
        if high > low:
            gone = dropped[begin : begin + len(document)].tolist()
            kept = [word for word, repeats in zip(document, gone) if not repeats]
        own = [start[low:high] - begin, end[low:high] - start[low:high], period[low:high]]
        yield len(document), own, b" ".join(kept).decode()


def periodic_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with what repeats itself in ``text``, which is left out, in three columns.

    ``n_words``; ``runs``, an array of (start, length, period) in words from 0, by start and period; and
    ``collapsed``, the text with only the first period of each run, its words joined by single blanks. A run
    has at least ``shortest`` words and two periods, and cannot be extended. Each row is judged by itself,
    repeated or not. Null texts have no words. Other columns of these names are replaced.
    """
    names = ["n_words", "runs", "collapsed"]
    kept = [c for c in docs.columns if c not in (text, *names)]
    fields = "array<struct<start:bigint,length:bigint,period:bigint>>"
    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast(fields).alias("runs"), F.lit("").alias("collapsed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out = [found for some in in_portions(batch[text]) for found in search([t or "" for t in some], hashes, shortest)]
            counts, runs, collapsed = zip(*out) if out else ((), (), ())
            ends = np.cumsum([0, *(len(own[0]) for own in runs)])
            parts = [pa.array(np.concatenate([own[i] for own in runs] or [np.empty(0, np.int64)])) for i in range(3)]
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
            arrays = [pa.array(counts, pa.int64()), listed, pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *arrays], [*kept, *names])

    return docs.select(*kept, text).mapInArrow(run, schema)
