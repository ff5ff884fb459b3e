"""BPE encoding and decoding with a vocabulary of lower-case words that mark their ends.

Each word is first cut greedily into longest tokens, from its end. That guess is right exactly when no two
neighbours could have grown into each other, which is checked for all pairs of many words at once;
only words that fail are merged step by step, lowest rank first. Text is normalised and split as the
vocabulary file says. Its special tokens count as such wherever they stand in a text.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.llm.word_grams import in_portions
from debtscope.sources.tables import read_table

WORD_END = "</w>"
# Texts with characters whose treatment depends on the version of Unicode or on their neighbours are
# normalised and split by the tokenizers library; these are most letters of Europe.
USUAL = [*range(0x300), *range(0x370, 0x3A3), *range(0x3A4, 0x530)]
SHORT = 100  # characters of words that are merged together rather than one by one
REMEMBERED = 200_000  # words whose ids a task remembers
REMEMBERED_LENGTH = 64  # longer words hardly ever return


def usual(category: str = "") -> str:
    """Those of the ``USUAL`` characters whose category starts so, as they stand in a pattern's brackets."""
    return "".join(re.escape(chr(c)) for c in USUAL if unicodedata.category(chr(c)).startswith(category))


class Merges:
    """The merges of a vocabulary, by rank, and what they say about neighbours.

    Words are strings over ``letters``, and end in ``END``. Tokens are numbered so that those made
    earlier have smaller numbers: first the characters, then one token for each merge.
    """

    END = "\uffff"

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        mark = lambda token: token[: -len(WORD_END)] + self.END if token.endswith(WORD_END) else token
        merges = [(mark(a), mark(b)) for a, b in merges]
        made = {a + b for a, b in merges}
        ids = {mark(token): number for token, number in vocabulary.items()}
        self.tokens = [token for token in ids if token not in made] + [a + b for a, b in merges]
        self.ids = np.array([ids[token] for token in self.tokens], np.int32)
        self.number = {token: number for number, token in enumerate(self.tokens)}
        self.first, self._none = len(self.tokens) - len(merges), len(merges)  # the latter ranks pairs that do not merge
        self.rank = {(self.number[a], self.number[b]): rank for rank, (a, b) in enumerate(merges)}
        self._halves = np.concatenate([np.full((self.first, 2), -1), np.array([*self.rank]).reshape(-1, 2)])
        later = (self._halves >= np.arange(len(self.tokens))[:, None]).any()
        if len(self.number) != len(self.tokens) or later:
            raise ValueError("each merge must make a token of its own, from tokens that are there before it")
        keys = self._halves[self.first :] @ (len(self.tokens), 1)
        order = np.argsort(keys)
        self._keys, self._ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, self._none)
        self._letters = np.zeros((2, 1 << 16), np.int64)  # a letter's token, within a word and at its end
        for token in self.tokens[: self.first]:
            self._letters[int(token[-1] == self.END), ord(token[0])] = self.number[token]
        self._size = np.array([len(token) for token in self.tokens])
        self._last = np.array([token[-1] == self.END for token in self.tokens])
        # A token that its own characters do not merge into would mislead the guess.
        sound = np.ones(len(self.tokens), bool)
        sound[self.first :] = self.stay_apart(*self._halves[self.first :].T, 2 * np.arange(len(merges)))
        for token, (a, b) in enumerate(self._halves[self.first :].tolist(), self.first):
            sound[token] &= sound[a] and sound[b]
        self._longest = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number in np.flatnonzero(sound).tolist():
            self._longest.add_word(self.tokens[number][::-1], number)
        self._longest.make_automaton()

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.tokens) + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._ranks[at], self._none)

    def stay_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int | None = None) -> np.ndarray:
        """For each pair of neighbours, whether nothing merges across their boundary.

        Both tokens are taken apart again, the one made last first. At every step, the two parts that
        touch may not have a merge that comes before the one that used up either of them. Equal merges
        go from left to right. Times are twice the rank, and one more on the right-hand side.
        """
        left, right = left.copy(), right.copy()
        until = np.broadcast_to(np.int64(2 * self._none) if until is None else until, left.shape).copy()
        apart, open_ = np.ones(len(left), bool), np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            merges = 2 * self._rank_of(a, b) < until[open_]
            apart[open_[merges]] = False
            split_right = b >= a
            newest = np.where(split_right, b, a)
            going = ~merges & (newest >= self.first)
            open_, split_right, newest = open_[going], split_right[going], newest[going]
            until[open_] = 2 * (newest - self.first) + split_right
            right[open_[split_right]] = self._halves[newest[split_right], 0]
            left[open_[~split_right]] = self._halves[newest[~split_right], 1]
        return apart

    def merge_all(self, words: list[str]) -> list[np.ndarray]:
        """The tokens of short words by merging neighbours, lowest rank first and then from the left.

        Every round merges the pair that is first in line of each word.
        """
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        letters = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        parts = self._letters[np.diff(owner, append=-1).astype(bool).astype(np.int64), letters]
        place, done = np.arange(len(parts)), []
        while len(parts):
            inside = owner[:-1] == owner[1:]
            rank = np.append(np.where(inside, self._rank_of(parts[:-1], parts[1:]), self._none), self._none)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest, at = np.divmod(np.minimum.reduceat(rank * len(rank) + np.arange(len(rank)), starts), len(rank))
            going = lowest < self._none
            stays = np.repeat(going, np.diff(np.append(starts, len(parts))))
            done.append(np.stack([owner[~stays], place[~stays], parts[~stays]]))
            parts[at[going]] = self.first + lowest[going]
            stays[at[going] + 1] = False
            parts, owner, place = parts[stays], owner[stays], place[stays]
        owner, place, parts = np.concatenate(done, axis=1)
        return np.split(parts[np.argsort(place)], np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def merge(self, word: str) -> np.ndarray:
        """The same for one word of any length, with a queue of the pairs that can merge."""
        parts = [self.number[c] for c in (*word[:-1], word[-1] + self.END)]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = []

        def offer(at: int, following: int) -> None:
            if at >= 0 and following < len(parts):
                pair = parts[at], parts[following]
                if pair in self.rank:
                    heapq.heappush(waiting, (self.rank[pair], at, following, pair))

        for at in range(len(parts) - 1):
            offer(at, at + 1)
        while waiting:
            rank, at, following, pair = heapq.heappop(waiting)
            if after[at] != following or (parts[at], parts[following]) != pair:
                continue
            parts[at], parts[following] = self.first + rank, -1
            after[at] = after[following]
            if after[at] < len(parts):
                before[after[at]] = at
            after[following] = -1
            offer(before[at], at)
            offer(at, after[at])
        return np.array([part for part in parts if part >= 0])

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word's tokens, as 32-bit integers."""
        if not words:
            return []
        # Longest tokens from the end of each word: the first one then always takes in the end itself.
        line = "".join([word + self.END for word in words])[::-1]
        tokens = np.fromiter((token for _, token in self._longest.iter_long(line)), np.int64)[::-1]
        wrong = ~self.stay_apart(tokens[:-1], tokens[1:]) & ~self._last[tokens[:-1]]
        ends = np.flatnonzero(self._last[tokens]) + 1
        failed = np.unique(np.searchsorted(ends, np.flatnonzero(wrong), side="right")).tolist()
        ids = self.ids[tokens].tobytes()
        found = [ids[start:end] for start, end in zip([0, *(4 * ends).tolist()], (4 * ends).tolist())]
        short = [place for place in failed if len(words[place]) <= SHORT]
        for place, merged in zip(short, self.merge_all([words[place] for place in short]) if short else ()):
            found[place] = self.ids[merged].tobytes()
        for place in failed:
            if len(words[place]) > SHORT:
                found[place] = self.ids[self.merge(words[place])].tobytes()
        return found


class WordCodec:
    """Encodes texts by a vocabulary file of the tokenizers library.

    It travels as the file's content, and each Python worker that receives it builds it once.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._vocabulary = vocabulary
        rules, content = Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        self._normalise, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        merges = (tuple(m.split(" ") if isinstance(m, str) else m) for m in content["model"]["merges"])
        self._merges = Merges(content["model"]["vocab"], list(merges))
        self._special = {token["content"]: np.int32(token["id"]).tobytes() for token in content["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split if self._special else lambda text: [text]
        # Bytes that are no visible character are spelt with characters from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [byte for byte in range(256) if byte not in visible]
        self._spelling = {byte: 256 + number for number, byte in enumerate(hidden)}
        self._unusual = re.compile(f"[^{usual()}]").search
        letter, number, blank = usual("L"), usual("N"), "\t-\r \x85\xa0"
        self._find = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{blank}{letter}{number}]+").findall
        self._known: dict[str, bytes] = {}

    def __reduce__(self):
        return WordCodec, (self._vocabulary,)

    def _words(self, text: str) -> list[str]:
        """A text's words after normalising."""
        if self._unusual(text) is None:
            return self._find(unicodedata.normalize("NFC", text).lower())
        text = self._normalise(text)
        return [text[start:end] for _, (start, end) in self._split(text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, words = self._known, []
        for text in texts:
            first, *others = self._cut(text)
            words.append(self._words(first))
            for special, part in zip(others[::2], others[1::2]):
                known[" " + special] = self._special[special]  # no word has a blank
                words[-1] += [" " + special, *self._words(part)]
        fresh = list(set(chain.from_iterable(words)).difference(known))
        spelt = [word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self._spelling) for word in fresh]
        known.update(zip(fresh, self._merges.encode(spelt)))
        out = [np.frombuffer(b"".join(map(known.__getitem__, found)), np.int32) for found in words]
        for word in fresh:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return out


def encode(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in its place, as an array called ``name``.

    ``vocabulary`` is the content of a vocabulary file. Each row is encoded by itself, repeated or not;
    null and empty texts have no ids. Another column called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordCodec(vocabulary))
    kept = [c for c in docs.columns if c not in (text, name)]
    schema = docs.select(*kept, F.array().cast("array<int>").alias(name)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            ids = [found for some in in_portions(batch[text]) for found in codec.encode([t or "" for t in some])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(ids, pa.list_(pa.int32()))], [*kept, name])

    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for: tokens with blanks between, words ending in their mark. Null stays null."""
    content = json.loads(vocabulary)
    tokens = content["model"]["vocab"] | {token["content"]: token["id"] for token in content["added_tokens"]}
    spelt = [""] * (max(tokens.values()) + 1)
    for token, number in tokens.items():
        spelt[number] = token
    shared = encoded.sparkSession.sparkContext.broadcast(spelt)
    schema = encoded.drop(name).withColumn(name, F.lit(None).cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            kept = [c for c in batch.schema.names if c != name]
            texts = [None if x.as_py() is None else " ".join(map(token, x.as_py())) for x in batch[ids]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, name])

    return encoded.drop(name).mapInArrow(run, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary of lower-case words in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document in lower-case words, decode it again, and report both as digests.

    Returns doc_id, n_tokens, ids_sha256 of the ids as decimals with blanks between, and
    decoded_sha256 of the text that they decode to. A null text counts as empty.
    """
    with open(vocabulary_path(), encoding="utf-8") as file:
        vocabulary = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode(encode(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
