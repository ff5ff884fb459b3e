"""Telling prose from junk without hand-made labels.

Simple rules vote on each document, and each abstains where it has nothing to say. Expectation
maximisation works out from their agreement over the whole corpus how far each can be trusted, and
with that how likely each document is prose. These likelihoods label the documents from which a
linear scorer over hashed features learns. The scorer judges every document, including those on
which the rules are silent or at odds.

Features are runs of three character classes, such as letter-letter-period, and repeated words.
They carry over to words and languages that the sample lacks.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.sources.tables import read_table

SAMPLE = 10_000  # documents to learn from, at most
FEATURES = 2_048
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".", b",", b"!", b"?", b"\"'`", b"()[]{}",
           b"|", b"#$%&*+/<=>@\\^_~", b"-:;", bytes(range(128, 256))]
PRIOR = 0.9  # expected accuracy of a rule, as strong as PRIOR_VOTES votes
PRIOR_VOTES = 20.0
STEADY = 50.0  # characters added to a text's length, so that a few in a short text weigh little


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.uint16)
    for number, members in enumerate(CLASSES):
        table[list(members)] = number
    return table


def describe(text: str, table: np.ndarray) -> tuple[np.ndarray, dict[str, float]]:
    """The hashed features of a text, and the shares that the rules look at."""
    raw, words = text.encode(), text.split()
    kinds = table[np.frombuffer(raw, np.uint8)]
    count = np.bincount(kinds, minlength=len(CLASSES) + 1)
    again = sum(map(operator.eq, words, words[1:]))
    code = kinds[:-2].astype(np.uint32) * 256 + kinds[1:-1] * 16 + kinds[2:] if len(raw) > 2 else np.empty(0, np.uint32)
    tokens = np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES).astype(np.float32)
    tokens[0] += again * len(raw) / max(1, len(words))  # the characters in words that repeat the one before
    features = np.sqrt(tokens / (len(raw) + STEADY))
    lines = text.splitlines()
    return features, {
        "words": len(words),
        "capitals": count[1] / max(1, count[0] + count[1]),
        "marks": count[7:9].sum() / max(1, len(words)),
        "symbols": count[12] / max(1, len(words)),
        "cells": count[11] / max(1, len(words)),
        "again": again / max(1, len(words)),
        "variety": min((len(set(words[at : at + 400])) / len(words[at : at + 400]) for at in range(0, len(words), 400)), default=0.0),
        "letters": (count[0] + count[1] + count[14]) / max(1, len(raw)),
        "sentences": sum(line.rstrip()[-1:] in (".", "!", "?", '"') for line in lines) / max(1, len(lines)),
    }


def votes(share: dict[str, float]) -> list[int]:
    """Each rule's vote: 1 for prose, -1 for junk, 0 for none."""
    long = share["words"] >= 20
    junk = lambda found: -1 if found else 0
    return [
        junk(share["words"] == 0),
        junk(share["capitals"] > 0.5 and long),
        junk(share["marks"] > 0.3 and long),
        junk(share["symbols"] > 0.2),
        junk(share["letters"] < 0.7 and long),
        junk(share["cells"] > 0.1),
        junk(share["again"] > 0.2 and long),
        junk(share["variety"] < 0.2 and long),
        1 if share["sentences"] > 0.5 and share["again"] < 0.1 and share["symbols"] < 0.05 else 0,
        1 if share["capitals"] < 0.2 and share["letters"] > 0.75 and share["again"] < 0.1 else 0,
        1 if share["marks"] < 0.1 and share["cells"] < 0.02 and 0.2 < share["variety"] else 0,
    ]


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(likelihood of prose for each pattern of votes, accuracy of each rule), by expectation maximisation.

    Each rule has its own rates of right, wrong and withheld votes, for prose and for junk. Rounds
    start from the plain majority of the votes.
    """
    kinds = np.stack([patterns > 0, patterns < 0, patterns == 0], axis=2).astype(float)  # pattern, rule, vote
    start = np.array([[PRIOR, 1 - PRIOR, 1.0], [1 - PRIOR, PRIOR, 1.0]]) * PRIOR_VOTES
    likely = 1 / (1 + np.exp(-np.log(PRIOR / (1 - PRIOR)) * patterns.sum(axis=1)))
    for _ in range(rounds):
        shares = np.stack([counts * likely, counts * (1 - likely)])  # class, pattern
        cast = np.einsum("cp,prv->crv", shares, kinds) + start[:, None, :]
        rates = cast / cast.sum(axis=2, keepdims=True)
        evidence = np.einsum("prv,crv->cp", kinds, np.log(rates)) + np.log(shares.sum(axis=1) + 1)[:, None]
        moved = 1 / (1 + np.exp(np.clip(evidence[1] - evidence[0], -500, 500)))
        done, likely = np.abs(moved - likely).max() < 1e-6, moved
        if done:
            break
    right = cast[0, :, 0] + cast[1, :, 1]
    return likely, right / (right + cast[0, :, 1] + cast[1, :, 0])


def fit_scorer(rows: np.ndarray, target: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model, fitted to likelihoods by Adam. ``rows`` hold features, and a one at the end.

    Prose and junk count as often as they occur. As most documents are prose, doubtful ones stay.
    """
    weights, mean, square = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(rows @ weights))) - target
        slope = rows.T @ error.astype(np.float32) / len(rows) + penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def learn_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> np.ndarray:
    """The scorer's weights, learnt from the votes on all texts and the features of about ``sample`` of them."""
    table = _class_table()
    rows = docs.select(F.xxhash64(key).alias("draw"), F.coalesce(text, F.lit("")).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = [bytes(v + 1 for v in votes(describe(t.as_py(), table)[1])) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(cast, pa.binary())], ["votes"])

    counted = rows.select("text").mapInArrow(vote, "votes binary").groupBy("votes").count().toPandas()
    if counted.empty:
        return np.zeros(FEATURES + 1, np.float32)
    patterns = np.array([list(v) for v in counted["votes"]], float) - 1
    likely, _ = label_model(patterns, counted["count"].to_numpy(float))
    label = dict(zip(map(bytes, counted["votes"]), likely.tolist()))

    def learn(group: pa.Table) -> pa.Table:
        rows, target = np.ones((len(group), FEATURES + 1), np.float32), np.empty(len(group), np.float32)
        for place, text in enumerate(group["text"]):
            rows[place, :-1], shares = describe(text.as_py(), table)
            target[place] = label[bytes(v + 1 for v in votes(shares))]
        weights = fit_scorer(rows, target)
        return pa.table({"weights": pa.array([weights.tolist()], pa.list_(pa.float32()))})

    few = int(np.ceil(1_000_000 * min(1.0, sample / float(counted["count"].sum()))))
    chosen = rows.where(F.pmod("draw", F.lit(1_000_000)) < few).select("text", F.lit(0).alias("model"))
    learnt = chosen.groupBy("model").applyInArrow(learn, "weights array<float>").first()
    return np.array(learnt[0] if learnt else [0.0] * (FEATURES + 1), np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add how likely each document is prose, from 0 to 1; texts without words score 0."""
    table = _class_table()
    schema = docs.drop(name).withColumn(name, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for value in batch[text]:
                features, shares = describe(value.as_py() or "", table)
                score = 1 / (1 + np.exp(-float(features @ weights[:-1] + weights[-1])))
                scores.append(score if shares["words"] else 0.0)
            kept = [c for c in batch.schema.names if c != name]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())], [*kept, name])

    return docs.drop(name).mapInArrow(run, schema)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality_score, and whether it is good enough to keep (0.5 or more)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def remove_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score as prose, with their columns as they are."""
    name = "__quality"
    return score_quality(docs, learn_quality(docs), name=name).where(F.col(name) >= 0.5).select(*docs.columns)
