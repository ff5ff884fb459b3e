"""Removing passages that an earlier document, or an earlier place in the same one, already has.

A passage counts as repeated from ``window`` words on. The corpus is read three times:

1. Each document names its landmarks: short phrases chosen by their hash, so that equal passages
   choose equal ones and every window has at least one. Counting them confirms which phrases recur.
2. Documents are dealt out in blocks. Each block compiles its recurring phrases into an Aho-Corasick
   automaton, which finds every occurrence of them in one pass over each document. Only windows
   around an occurrence can recur; the blocks note where these lie, and report the first place of each.
3. Each block learns which of its windows came earlier in other blocks, compares the noted ones with
   each other, and removes the words that later ones cover.

Hashes travel in packets, one for each range of their values. A batch or block reports each phrase
and window once, so what is gathered on one of them is bounded by the number of batches or blocks,
however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.llm.storage import Workspace
from debtscope.llm.word_grams import WordHashes, gram_hashes, smallest_within
from debtscope.sources.tables import read_table

WINDOW = 20
PHRASE = 5
BLOCK_BYTES = 16_000_000


def landmarks(words: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the phrases that have the smallest hash within some window."""
    grams = gram_hashes(words, phrase)
    width = window - phrase + 1
    if len(grams) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = smallest_within(grams, width)
    # A phrase counts if one of the windows around it has it as its smallest: if their largest minimum is the phrase's own.
    around = ~smallest_within(~np.pad(least, width - 1), width)
    places = np.flatnonzero(around == grams)
    return places, grams[places]


class WordCodes(dict):
    """Four characters for each word of the phrases, and four blanks for any other word.

    Few different characters keep the automaton's nodes small, which it searches one by one; the
    first of the four is from a range of its own, so that matches start where words do.
    """

    def __missing__(self, word: bytes) -> str:
        return "    "

    def add(self, words: list[bytes]) -> None:
        for word in words:
            if word not in self:  # beyond a million words they share codes, which only adds occurrences
                number = len(self)
                self[word] = chr(64 + number % 32) + "".join(chr(96 + (number >> shift) % 32) for shift in (5, 10, 15))


def occurrences(documents: list[list[bytes]], phrases: list[tuple[int, int]], length: int) -> Iterator[np.ndarray]:
    """For each document, every place where one of ``phrases``, given as (document, place), starts."""
    codes, automaton = WordCodes(), ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for document, place in phrases:
        words = documents[document][place : place + length]
        codes.add(words)
        automaton.add_word("".join(map(codes.__getitem__, words)))
    automaton.make_automaton()
    for words in documents:
        found = automaton.iter("".join(map(codes.__getitem__, words))) if phrases else ()
        yield np.fromiter(((end + 1) // 4 - length for end, _ in found), np.int64)


def scattered(ranges: int, hashes: np.ndarray, *others: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Cut sorted hashes, and what goes with them, into ``ranges`` equal ranges of their values, as bytes."""
    edges = np.searchsorted(hashes, np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges))
    for number, (start, end) in enumerate(zip([0, *edges.tolist()], [*edges.tolist(), len(hashes)])):
        if end > start:
            yield number, [array[start:end].tobytes() for array in (hashes, *others)]


def gathered(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column of bytes."""
    return np.frombuffer(b"".join(value.as_py() for value in column), kind)


def by_block(hashes: np.ndarray, blocks: np.ndarray) -> pa.Table:
    """(block, hashes) with one row for each block."""
    order = np.argsort(blocks, kind="stable")
    unique, starts = np.unique(blocks[order], return_index=True)
    parts = np.split(hashes[order], starts[1:]) if len(unique) else []
    return pa.table({"block": pa.array(unique, pa.int64()), "hashes": pa.array([part.tobytes() for part in parts], pa.binary())})


def in_order(texts: pa.Table) -> tuple[list[int | None], np.ndarray, list[list[bytes]]]:
    """(keys, places, words) of a block's documents by key and text, those without a key last.

    A place is the key, or the largest number there is.
    """
    texts = texts.take(pc.sort_indices(texts, [("doc", "ascending"), ("text", "ascending")]))
    last = pa.scalar(np.iinfo(np.int64).max, pa.int64())
    words = [text.as_py().encode().split() for text in texts["text"]]
    return texts["doc"].to_pylist(), pc.fill_null(texts["doc"], last).to_numpy(), words


def recurring_phrases(docs: DataFrame, work: Workspace, ranges: int, window: int, phrase: int) -> DataFrame:
    """(block, hashes): the landmarks of each block that recur in the corpus.

    Those that recur within a batch are known at once; of these, the batch passes on just one place.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            blocks, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for block, text in zip(batch["block"].to_pylist(), batch["text"]):
                found.append(landmarks(words.of(text.as_py().encode().split()), window, phrase)[1])
                blocks.append(np.full(len(found[-1]), block, np.int64))
            hashes, blocks = np.concatenate(found), np.concatenate(blocks)
            order = np.argsort(hashes)
            hashes, blocks = hashes[order], blocks[order]
            unique, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            again = np.repeat(counts > 1, counts)
            known = by_block(hashes[again], blocks[again])
            parts = [(number, None, *rest) for number, rest in scattered(ranges, unique, blocks[first])]
            parts += [(None, block, hashes, None) for block, hashes in zip(known["block"].to_pylist(), known["hashes"].to_pylist())]
            columns = list(zip(*parts)) or [[]] * 4
            types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["range", "block", "hashes", "blocks"])

    def compare(group: pa.Table) -> pa.Table:
        hashes, blocks = gathered(group["hashes"], np.uint64), gathered(group["blocks"], np.int64)
        _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = counts[place] > 1
        return by_block(hashes[again], blocks[again])

    named = work.keep(docs.select("block", "text").mapInArrow(name, "range int, block long, hashes binary, blocks binary"))
    compared = named.where("range IS NOT NULL").groupBy("range").applyInArrow(compare, "block long, hashes binary")
    return compared.union(named.where("range IS NULL").select("block", "hashes"))


def earlier_windows(docs: DataFrame, phrases: DataFrame, work: Workspace, ranges: int, window: int, phrase: int) -> DataFrame:
    """(block, hashes, stretches): what each block has to know of its windows.

    ``hashes`` are those of windows that start earlier in another block. ``stretches`` say where windows
    lie that can recur at all: the number of the document, the first and the last place, for each stretch.
    """

    def locate(texts: pa.Table, known: pa.Table) -> pa.Table:
        hashes = WordHashes()
        wanted = np.unique(gathered(known["hashes"], np.uint64))
        _, order, documents = in_order(texts)
        arrays, phrases = [], {}
        for number, words in enumerate(documents):
            arrays.append(hashes.of(words))
            places, found = landmarks(arrays[-1], window, phrase)
            at = np.minimum(np.searchsorted(wanted, found), max(0, len(wanted) - 1))
            recurs = wanted[at] == found if len(wanted) else np.zeros(len(found), bool)
            for gram, place in zip(found[recurs].tolist(), places[recurs].tolist()):
                phrases.setdefault(gram, (number, place))
        windows, holders, stretches = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty((0, 3), np.int64)]
        for number, (array, places) in enumerate(zip(arrays, occurrences(documents, list(phrases.values()), phrase))):
            count = len(array) - window + 1
            if count <= 0 or not len(places):
                continue
            # A phrase lies in the windows that start up to window - phrase words before it.
            near = np.bincount(np.clip(places - (window - phrase), 0, count), minlength=count + 1)
            near = near - np.bincount(np.clip(places + 1, 0, count), minlength=count + 1)
            edges = np.flatnonzero(np.diff(np.cumsum(near)[:-1] > 0, prepend=False, append=False)).reshape(-1, 2)
            stretches.append(np.column_stack([np.full(len(edges), number), edges]))
            windows += [gram_hashes(array[start : end + window - 1], window) for start, end in edges.tolist()]
            holders.append(np.full(int((edges[:, 1] - edges[:, 0]).sum()), order[number]))
        windows, holders = np.concatenate(windows), np.concatenate(holders)
        by_hash = np.lexsort((holders, windows))
        unique, first = np.unique(windows[by_hash], return_index=True)
        block = texts["block"][0].as_py() if len(texts) else None
        parts = [(number, block, *rest, None) for number, rest in scattered(ranges, unique, holders[by_hash][first])]
        parts.append((None, block, None, None, np.concatenate(stretches).tobytes()))
        types = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*parts), types)], ["range", "block", "hashes", "docs", "stretches"])

    def compare(group: pa.Table) -> pa.Table:
        hashes, holders = gathered(group["hashes"], np.uint64), gathered(group["docs"], np.int64)
        blocks = np.repeat(group["block"].to_numpy(), [len(value.as_py()) // 8 for value in group["hashes"]])
        order = np.lexsort((holders, hashes))
        hashes, holders, blocks = hashes[order], holders[order], blocks[order]
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        later = holders > holders[first][place]
        return by_block(hashes[later], blocks[later])

    located = work.keep(
        docs.groupBy("block")
        .cogroup(phrases.groupBy("block"))
        .applyInArrow(locate, "range int, block long, hashes binary, docs binary, stretches binary")
    )
    windows = located.where("range IS NOT NULL").drop("stretches")
    earlier = windows.groupBy("range").applyInArrow(compare, "block long, hashes binary")
    return earlier.unionByName(located.where("range IS NULL").select("block", "stretches"), allowMissingColumns=True)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Each document without the words that lie in an earlier-seen run of ``window`` words.

    Returns (``key``, n_words, n_removed, kept), ``kept`` being the other words joined by single
    spaces. Earlier means a smaller key, which must be a whole number, or a smaller position in the
    same document; documents without a key come last, and count as one. Runs are judged on the input.
    Null texts have no words; rows that repeat a key and its text are judged alike.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    count = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    rows = rows.select(F.pmod(F.xxhash64("doc"), F.lit(count)).alias("block"), "doc", "text")

    def drop(texts: pa.Table, known: pa.Table) -> pa.Table:
        hashes = WordHashes()
        elsewhere = np.unique(gathered(known["hashes"].drop_null(), np.uint64))
        stretches = gathered(known["stretches"].drop_null(), np.int64).reshape(-1, 3)
        keys, order, documents = in_order(texts)
        windows, starts = [], [np.empty(0, np.int64)]
        for number, start, end in stretches.tolist():
            windows.append(gram_hashes(hashes.of(documents[number][start : end + window - 1]), window))
            starts.append(np.arange(start, end))
        every = np.concatenate([np.empty(0, np.uint64), *windows])
        within = np.concatenate(starts)
        number = np.repeat(stretches[:, 0], stretches[:, 2] - stretches[:, 1])
        holder = order[number]
        _, first, place = np.unique(every, return_index=True, return_inverse=True)
        first = first[place]
        repeated = (holder > holder[first]) | ((holder == holder[first]) & (within > within[first]))
        if len(elsewhere):
            repeated |= elsewhere[np.minimum(np.searchsorted(elsewhere, every), len(elsewhere) - 1)] == every
        later = np.flatnonzero(repeated)
        edges = np.searchsorted(number[later], np.arange(len(documents) + 1)).tolist()
        out = []
        for doc, words, low, high in zip(keys, documents, edges, edges[1:]):
            kept = words
            if high > low:
                starts = within[later[low:high]]
                covered = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                kept = [word for word, repeats in zip(words, np.cumsum(covered).tolist()) if not repeats]
            out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = list(zip(*out)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["doc", "n_words", "n_removed", "kept"])

    with Workspace(docs.sparkSession) as work:
        phrases = recurring_phrases(rows, work, count, window, phrase)
        earlier = work.outlive(earlier_windows(rows, phrases, work, count, window, phrase))
    kept = rows.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(drop, "doc long, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("doc", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once repeated passages of 20 or more words are gone.

    Returns doc_id, n_words, n_removed, and kept_sha256, a digest of the remaining words.
    """
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
