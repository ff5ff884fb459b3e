"""Scoring documents for toxicity with a small convolutional network.

A word is embedded as the mean of vectors for itself and its beginnings, found by hashing, so that
an unseen form of a known word stem is still recognised. Filters of one, two and three words slide
over the whole text, the strongest response of each filter counts, and a logistic unit weighs them.
The network is written in numpy. It learns from all labelled texts: a copy in each task learns from one
part of them, and after each round all copies are brought together.

Languages differ in how strongly filters respond, so each has its own threshold, set on labelled
texts that training left out. The language is guessed from function words in the text. Scores are
shifted by the threshold, so that 0.5 is the limit in every language.
"""

from __future__ import annotations

import copy
import io
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.llm.key_filter import key_filter, select_keys
from debtscope.llm.storage import Workspace
from debtscope.sources.tables import read_table

PART = 10_000  # texts that one copy of the network learns from, or so many that have PART_SIZE characters
PART_SIZE = 25_000_000
BUCKETS = 1 << 20
RARE = 0.001  # share of a class's texts below which a feature gets no vector
BEGINNINGS = (3, 4, 5, 6, 7)  # characters
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
ROUNDS, EPOCHS, BATCH, RATE = 3, 2, 64, 0.05
SLICE = 1 << 14  # of the network's numbers that are brought together at a time
STEPS = 1_000  # per unit of a score, when texts are counted by their scores
TOGETHER = 1_000  # texts that are scored in one go

# Frequent words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the and of to is that with for was",
    "de": "der die das und ist nicht mit ein zu den",
    "fr": "le les des et est une pour dans que du",
    "es": "el los las y es una por con del no",
}


class Words(dict):
    """Numbers words from 1 in the order they come; 0 stands for the space after a text."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self) + 1
        return number


def read_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, Words]:
    """(the word numbers of all texts, where each text starts, the words); texts are set apart by zeros."""
    words, numbers, starts, at = Words(), [], [], 0
    gap = np.zeros(max(WIDTHS), np.int64)
    for text in texts:
        own = text.lower().split()
        numbers += [np.fromiter(map(words.__getitem__, own), np.int64, len(own)), gap]
        starts.append(at)
        at += len(own) + len(gap)
    return np.concatenate(numbers or [gap]), np.array(starts, np.int64), words


def word_features(words: Collection[str]) -> np.ndarray:
    """The buckets of each word and its beginnings, from row 1 on; -1 where the word is too short for one."""
    found = np.full((len(words) + 1, 1 + len(BEGINNINGS)), -1, np.int64)
    hashes, counts = [], [0]
    for word in words:
        word, before = word.strip(".,;:!?\"'()[]{}*_-"), len(hashes)
        hashes.append(xxhash.xxh3_64_intdigest(word))
        for length in BEGINNINGS:
            if len(word) <= length:
                break
            hashes.append(xxhash.xxh3_64_intdigest(word[:length], length))
        counts.append(len(hashes) - before)
    found[np.arange(found.shape[1]) < np.array(counts)[:, None]] = np.array(hashes, np.uint64) % np.uint64(BUCKETS)
    return found


def count_features(texts: list[str], toxic: np.ndarray, seen: np.ndarray) -> None:
    """Add to ``seen`` in how many clean (row 0) and toxic (row 1) texts each bucket occurs."""
    for text, kind in zip(texts, toxic.astype(int).tolist()):
        found = np.unique(word_features(list(dict.fromkeys(text.lower().split()))))
        seen[kind, found[found >= 0]] += 1


def guess_language(numbers: np.ndarray, starts: np.ndarray, words: Words) -> np.ndarray:
    """For each text, the place in ``FUNCTION_WORDS`` of the language with most function words; one more if none has any."""
    known = np.zeros((len(words) + 1, len(FUNCTION_WORDS)), np.int32)
    for language, own in enumerate(FUNCTION_WORDS.values()):
        known[[words[word] for word in own.split() if word in words], language] = 1
    if not len(starts):
        return starts
    counts = np.stack([np.add.reduceat(column[numbers], starts) for column in known.T], axis=1)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), len(FUNCTION_WORDS))


class Network:
    """The convolutional network; ``buckets`` are those that were seen often enough to have a vector."""

    def __init__(self, buckets: np.ndarray, vectors: np.ndarray, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.buckets = buckets
        self.vectors = vectors  # the last one stays zero, for all other buckets
        self.filters = [draw.normal(0, 0.3, (width, SIZE, FILTERS)) for width in WIDTHS]
        for weights in self.filters:  # the first filter starts out as what the vectors know of toxicity
            weights[:, :, 0] = 0
            weights[0, 0, 0] = 1
        self.bias = np.zeros((len(WIDTHS), FILTERS))
        self.output = draw.normal(0, 0.1, (len(WIDTHS), FILTERS))
        self.output[:, 0] = 1
        self.constant = np.array(-2.0)
        self.squares = [np.full(p.shape, 1e-2) for p in self.parameters()]  # of all slopes so far
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    @classmethod
    def begin(cls, buckets: np.ndarray, seen: np.ndarray, totals: np.ndarray) -> "Network":
        """An untrained network that knows how often each bucket was ``seen`` in ``totals`` clean and toxic texts."""
        often = (seen / np.maximum(totals, 1)[:, None]).sum(axis=0) >= 2 * RARE
        often &= seen.sum(axis=0) >= 3
        if not often.any():
            return cls(np.array([-2]), np.zeros((2, SIZE)))
        buckets, seen = buckets[often], seen[:, often]
        vectors = np.random.default_rng(0).normal(0, 0.05, (len(buckets) + 1, SIZE))
        rate = (seen + 0.5) / (totals[:, None] + 1)
        vectors[:-1, 0] = np.log(rate[1] / rate[0]) * (seen.sum(axis=0) / (seen.sum(axis=0) + 5.0))
        vectors[-1] = 0
        return cls(buckets, vectors)

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.buckets, features), len(self.buckets) - 1)
        return np.where(self.buckets[at] == features, at, len(self.buckets))

    def embed(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = np.maximum((rows < len(self.buckets)).sum(axis=1), 1)
        return self.vectors[rows].sum(axis=1) / known[:, None], known

    def respond(self, embedded: np.ndarray, numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(score, strongest responses, their places) for each text."""
        best = np.empty((len(starts), len(WIDTHS), FILTERS))
        places = np.empty(best.shape, np.int64)
        ends = [*starts[1:].tolist(), len(numbers)]
        for kind, width in enumerate(WIDTHS):
            by_word = [(embedded @ weights).astype(np.float32) for weights in self.filters[kind]]
            size = len(numbers) - width + 1
            response = by_word[0][numbers[:size]]
            for at in range(1, width):
                response += by_word[at][numbers[at : at + size]]
            for text, (start, end) in enumerate(zip(starts.tolist(), ends)):
                own = response[start : end - width + 1]
                place = own.argmax(axis=0)
                places[text, kind] = place + start
                best[text, kind] = own[place, np.arange(FILTERS)]
        best = np.maximum(best + self.bias, 0)
        return (best * self.output).sum(axis=(1, 2)) + self.constant, best, places

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The unshifted scores of whole texts, and their languages."""
        numbers, starts, words = read_words(texts)
        embedded, _ = self.embed(self.rows_of(word_features(words)))
        return self.respond(embedded, numbers, starts)[0], guess_language(numbers, starts, words)

    def judge(self, texts: list[str]) -> np.ndarray:
        """From 0 to 1, above 0.5 for toxic texts."""
        scores, languages = self.score(texts)
        shifted = scores - self.thresholds[languages]
        return 1 / (1 + np.exp(-np.clip(shifted, -50, 50)))

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.bias, self.output, self.constant]

    def learn(self, texts: list[str], toxic: np.ndarray, share: float, seed: int = 2) -> None:
        """Train on ``texts`` by stochastic descent; both classes weigh the same, if ``share`` of all texts are toxic."""
        weight = np.where(toxic > 0, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
        draw = np.random.default_rng(seed)
        order = np.argsort([len(t) for t in texts], kind="stable")  # texts of like length share a batch
        batches = [order[i : i + BATCH] for i in range(0, len(order), BATCH)]
        numbers, starts, words = read_words([texts[i] for i in order])
        features = self.rows_of(word_features(words)).astype(np.int32)
        ready = []
        for own in np.split(starts, range(BATCH, len(starts), BATCH)):
            end = starts[len(ready) * BATCH + len(own)] if len(ready) + 1 < len(batches) else len(numbers)
            used, renumbered = np.unique(numbers[own[0] : end], return_inverse=True)  # 0 stays 0
            ready.append((renumbered, own - own[0], features[used]))
        for _ in range(EPOCHS):
            for at in draw.permutation(len(batches)):
                numbers, starts, rows = ready[at]
                embedded, known = self.embed(rows)
                scores, best, places = self.respond(embedded, numbers, starts)
                error = (1 / (1 + np.exp(-np.clip(scores, -50, 50))) - toxic[batches[at]]) * weight[batches[at]] / len(starts)
                back = error[:, None, None] * self.output * (best > 0)
                moved = np.zeros(embedded.shape)
                slopes = []
                for kind, width in enumerate(WIDTHS):
                    slope = np.empty(self.filters[kind].shape)
                    for offset in range(width):
                        there = numbers[places[:, kind] + offset]  # text, filter
                        slope[offset] = np.einsum("tf,tfs->sf", back[:, kind], embedded[there])
                        np.add.at(moved, there, back[:, kind, :, None] * self.filters[kind][offset].T)
                    slopes.append(slope)
                touched = np.flatnonzero(moved.any(axis=1))
                used, place = np.unique(rows[touched], return_inverse=True)
                vectors = np.zeros((len(used), SIZE))
                np.add.at(vectors, place.reshape(-1, rows.shape[1]), (moved[touched] / known[touched, None])[:, None, :])
                vectors[used == len(self.buckets)] = 0
                self.squares[0][used] += vectors**2
                self.vectors[used] -= RATE * vectors / np.sqrt(self.squares[0][used])
                slopes += [back.sum(axis=0), (error[:, None, None] * best).sum(axis=0), error.sum()]
                for value, slope, square in zip(self.parameters()[1:], slopes, self.squares[1:]):
                    square += slope**2
                    value -= RATE * slope / np.sqrt(square)

    def calibrate(self, scores: np.ndarray, languages: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steady: float = 20.0) -> None:
        """Set each language's threshold where its errors are fewest; few texts leave it near the common one.

        ``weight`` tells how many texts have this score, language and label.
        """

        def least(chosen: np.ndarray) -> float:
            value, place = np.unique(scores[chosen], return_inverse=True)
            load, label = weight[chosen], toxic[chosen]
            missed = np.concatenate([[0], np.cumsum(np.bincount(place, load * label))])  # toxic texts below the limit
            wrong = np.concatenate([[0], np.cumsum(np.bincount(place, load * (1 - label))[::-1])])[::-1]  # clean ones above it
            edges = np.concatenate([[value[0] - 1], (value[1:] + value[:-1]) / 2, [value[-1] + 1]])
            good = np.flatnonzero(np.isclose(missed + wrong, (missed + wrong).min()))
            return float(edges[good[len(good) // 2]])

        common = least(np.arange(len(scores))) if len(scores) else 0.0
        for language in range(len(self.thresholds)):
            own = np.flatnonzero(languages == language)
            known = (toxic[own] * weight[own]).sum()
            share = known / (known + steady)
            self.thresholds[language] = common + share * ((least(own) if len(own) else 0.0) - common)

    def state(self) -> list[np.ndarray]:
        """All that training changes."""
        return [*self.parameters(), *self.squares]

    def pack(self) -> bytes:
        file = io.BytesIO()
        np.savez_compressed(file, self.buckets, self.thresholds, *self.parameters())
        return file.getvalue()

    @classmethod
    def unpack(cls, packed: bytes) -> "Network":
        with np.load(io.BytesIO(packed)) as saved:
            parts = [saved[name] for name in saved.files]
        network = cls(parts[0], parts[2])
        network.thresholds, network.filters = parts[1], parts[3 : 3 + len(WIDTHS)]
        network.bias, network.output, network.constant = parts[3 + len(WIDTHS) :]
        return network


def train(texts: list[str], toxic: np.ndarray, weight: np.ndarray, held_back: np.ndarray) -> Network:
    """A calibrated network from a few texts at hand. ``weight`` tells how many texts each stands for."""
    own, label = [texts[i] for i in np.flatnonzero(~held_back)], toxic[~held_back].astype(float)
    seen = np.zeros((2, BUCKETS), np.int64)
    count_features(own, label, seen)
    network = Network.begin(np.arange(BUCKETS), seen, np.array([(label == 0).sum(), (label == 1).sum()]))
    for _ in range(ROUNDS if own else 0):
        network.learn(own, label, label.mean())
    rest = [texts[i] for i in np.flatnonzero(held_back)]
    network.calibrate(*network.score(rest), toxic[held_back].astype(float), weight[held_back])
    return network


def begin_network(texts: DataFrame, totals: np.ndarray) -> Network:
    """An untrained network with vectors for the features of all ``texts`` (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            count_features(batch["text"].to_pylist(), batch["toxic"].to_numpy(), seen)
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, seen[:, used])], ["bucket", "clean", "toxic"])

    counted = texts.select("text", "toxic").mapInArrow(count, "bucket long, clean long, toxic long")
    sums = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = F.col("clean") / float(max(totals[0], 1)) + F.col("toxic") / float(max(totals[1], 1))
    # Rare features stay behind; ``begin`` draws the exact line.
    often = sums.where((rate > RARE) & (F.col("clean") + F.col("toxic") >= 3)).toPandas().sort_values("bucket")
    return Network.begin(often["bucket"].to_numpy(), often[["clean", "toxic"]].to_numpy().T, totals)


def learn_together(network: Network, texts: DataFrame, share: float) -> None:
    """Let a copy of ``network`` learn from each part of ``texts`` (text, toxic, part), and change it as they changed.

    Each number moves by the mean of the copies that moved it, so that words which few parts have are learnt too.
    """
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def changes(texts: list[str], toxic: list[int]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        own.learn(texts, np.array(toxic, float), share)
        moved = np.concatenate([(new - old).ravel() for new, old in zip(own.state(), shared.value.state())]).astype(np.float32)
        for start in range(0, len(moved), SLICE):
            row = [[start], [len(texts)], [moved[start : start + SLICE].tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.int64(), pa.int64(), pa.binary()))], ["start", "texts", "moved"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, size, part = [], [], 0, None
        for batch in batches:
            for text, label, own in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "part"))):
                if texts and (own != part or size > PART_SIZE):
                    yield from changes(texts, toxic)
                    texts, toxic, size = [], [], 0
                texts.append(text)
                toxic.append(label)
                size, part = size + len(text), own
        if texts:
            yield from changes(texts, toxic)

    def unite(group: pa.Table) -> pa.Table:
        total = load = 0.0
        for texts, moved in zip(group["texts"], group["moved"]):
            change = np.frombuffer(moved.as_py(), np.float32).astype(float)
            total, load = total + texts.as_py() * change, load + texts.as_py() * (change != 0)
        return pa.table({"start": group["start"][:1], "moved": pa.array([(total / np.maximum(load, 1)).tobytes()], pa.binary())})

    moved = texts.select("text", "toxic", "part").mapInArrow(learn, "start long, texts long, moved binary")
    slices = moved.groupBy("start").applyInArrow(unite, "start long, moved binary").collect()
    change = np.concatenate([np.frombuffer(row.moved) for row in sorted(slices, key=lambda row: row.start)] or [np.empty(0)])
    shared.destroy()
    at = 0
    for value in network.state() if len(change) else []:
        value += change[at : at + value.size].reshape(value.shape)
        at += value.size


def scores_by_language(network: Network, texts: DataFrame) -> pd.DataFrame:
    """(score, language, toxic, count): how many of ``texts`` have each score, rounded to ``STEPS`` per unit."""
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), TOGETHER):
                batch = whole.slice(start, TOGETHER)
                scores, languages = shared.value.score(batch["text"].to_pylist())
                steps = np.rint(np.clip(scores, -100, 100) * STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(languages), batch["toxic"]], ["step", "language", "toxic"])

    found = texts.select("text", "toxic").mapInArrow(run, "step long, language long, toxic int")
    return found.groupBy((F.col("step") / STEPS).alias("score"), "language", "toxic").count().toPandas()


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> bytes:
    """A trained network, packed, from all texts that ``labels`` marks with 0 or 1. One in four sets the thresholds."""
    with Workspace(docs.sparkSession) as work:
        marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
        parts = marked.count() * 3 // 4 // PART + 1
        texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("mark", F.xxhash64("key"))
        # Only labelled texts are moved. Dealing them out after the join keeps Spark from choosing smaller parts.
        some = select_keys(texts, key_filter(marked.select(F.xxhash64("key").alias("mark")), "mark"), "mark").drop("mark")
        dealt = some.join(marked, "key").repartition(parts, "key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id())
        known = work.keep(dealt.select("text", "toxic", "part", (F.pmod(F.xxhash64("key"), F.lit(4)) == 0).alias("back")))
        own = known.where(~F.col("back"))
        counts = {row.toxic: row["count"] for row in own.groupBy("toxic").count().collect()}
        totals = np.array([counts.get(0, 0), counts.get(1, 0)])
        network = begin_network(own, totals)
        for _ in range(ROUNDS):
            learn_together(network, own, totals[1] / max(totals.sum(), 1))
        tested = scores_by_language(network, known.where("back"))
        network.calibrate(*(tested[c].to_numpy(t) for c, t in (("score", float), ("language", int), ("toxic", float), ("count", float))))
    return network.pack()


def score_toxicity(docs: DataFrame, model: bytes, text: str = "text", name: str = "score") -> DataFrame:
    """Add how likely each text is toxic, from 0 to 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.drop(name).withColumn(name, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network.unpack(shared.value)
        for whole in batches:
            for start in range(0, len(whole), TOGETHER):
                batch = whole.slice(start, TOGETHER)
                scores = network.judge([value.as_py() or "" for value in batch[text]])
                kept = [c for c in batch.schema.names if c != name]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())], [*kept, name])

    return docs.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """Whether a document's label is set aside for testing, which holds for every fifth checksum of its id."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learnt from the labels that are not held out.

    Returns doc_id, held_out, score from 0 to 1, and predicted, which is 1 from a score of 0.5 on.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
