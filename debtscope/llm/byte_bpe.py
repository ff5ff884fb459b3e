"""Byte-level BPE encoding and decoding of whole documents.

Documents of up to ``CHUNK`` characters are encoded where they are read. A longer one is cut into
overlapping chunks that tasks encode in parallel: a chunk starts splitting its text into pre-tokens
``OVERLAP`` characters early, and goes on into the next chunk. Splitting has no memory, so from the
first boundary that two neighbours share they agree on all that follows; that boundary is where one
chunk ends and the next begins. Where two neighbours share none, as in the middle of one giant
word, the document is split again from its start in one go.

A document's ids are kept as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.sources.tables import read_table

# How a text is split into pre-tokens, each of which is encoded on its own.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 1_024


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: one token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes one text with ``ranks``; built once in each task."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._bpe = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(PRE_TOKEN)

    def encode(self, text: str) -> bytes:
        return self._bpe.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def first_boundary(self, text: str, start: int, at_least: int) -> int | None:
        """The first pre-token boundary at ``at_least`` or later when splitting begins at ``start``.

        None if it may lie beyond ``text``: its end counts as no boundary. Neither do places after white
        space, as how that is split depends on what follows.
        """
        if start >= at_least:
            return start
        for match in self._split.finditer(text, start):
            if match.end() >= at_least and not match[0].isspace():
                return match.end() if match.end() < len(text) else None
        return None

    def encode_in_steps(self, text: str, step: int) -> bytes:
        """Encode a long text from its start, about ``step`` characters at a time."""
        out, at, size = [], 0, step
        while len(text) - at > size:
            end = self.first_boundary(text[at : at + 2 * size], 0, size)
            if end is None:  # one pre-token longer than the step
                size *= 2
                continue
            out.append(self.encode(text[at : at + end]))
            at, size = at + end, step
        return b"".join([*out, self.encode(text[at:])])


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The token ids of every text: (``key``, ids binary).

    One row for each of ``docs``, also where keys repeat or are null. A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            ids = [codec.encode(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(ids, pa.binary())], ["key", "ids"])

    def piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's ids between the boundaries at its two ends, and where those lie."""
        codec = Codec(shared.value)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                window, origin, start = row["window"], max(0, row["part"] * chunk - overlap), row["part"] * chunk
                begin = codec.first_boundary(window, 0, start - origin)
                end = len(window) if row["last"] else None
                if begin is not None and not row["last"]:
                    end = codec.first_boundary(window, begin, start + chunk - origin)
                fits = begin is not None and end is not None
                ids = codec.encode(window[begin:end]) if fits else b""
                body = window[start - origin : start - origin + chunk]
                out.append((row["key"], row["digest"], row["copies"], row["part"], origin + begin if fits else -1, origin + end if fits else -1, ids, body))
            columns = list(zip(*out)) or [[]] * 8
            types = [batch.schema.field("key").type, pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            names = ["key", "digest", "copies", "part", "begin", "end", "ids", "body"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def stitch(group: pa.Table) -> pa.Table:
        parts = sorted(group.to_pylist(), key=lambda r: r["part"])
        meet = all(a["end"] == b["begin"] >= 0 for a, b in zip(parts, parts[1:]))
        if meet:
            ids = b"".join(p["ids"] for p in parts)
        else:
            ids = Codec(shared.value).encode_in_steps("".join(p["body"] for p in parts), chunk)
        return pa.table({"key": group["key"][:1], "copies": group["copies"][:1], "ids": pa.array([ids], pa.binary())})

    size = F.length("text")
    short = rows.where(size <= chunk).mapInArrow(whole, f"key {key_type}, ids binary")
    parts = F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int"))
    windows = (
        rows.where(size > chunk)
        .groupBy("key", "text")  # equal rows are encoded once
        .agg(F.count("*").alias("copies"))
        .withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
        .select("key", "digest", "copies", "text", F.explode(parts).alias("part"), F.floor((size - 1) / chunk).cast("int").alias("final"))
        .select(
            "key",
            "digest",
            "copies",
            "part",
            (F.col("part") == F.col("final")).alias("last"),
            F.substring(
                F.col("text"),
                F.greatest(F.col("part") * chunk - overlap, F.lit(0)) + 1,
                F.when(F.col("part") == 0, chunk + overlap).otherwise(chunk + 2 * overlap),
            ).alias("window"),
        )
        .repartition("key", "digest", "part")
    )
    pieces = windows.mapInArrow(
        piece, f"key {key_type}, digest string, copies long, part int, begin long, end long, ids binary, body string"
    )
    stitched = pieces.groupBy("key", "digest").applyInArrow(stitch, f"key {key_type}, copies long, ids binary")
    long = stitched.select("key", "ids", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("key", "ids")
    return short.unionByName(long).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the raw bytes that ``ids`` stand for; null ids give null bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = encoded.drop(name).withColumn(name, F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            raw = [None if x.as_py() is None else codec.decode(x.as_py()) for x in batch[ids]]
            kept = [(c, batch[c]) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*(v for _, v in kept), pa.array(raw, pa.binary())], [*(c for c, _ in kept), name])

    return encoded.drop(name).mapInArrow(run, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report both as digests.

    Returns doc_id, n_tokens, ids_sha256 of the ids as stored, and decoded_sha256 of the bytes that
    they decode to. A null text counts as empty.
    """
    ranks = read_ranks(vocabulary_path())
    decoded = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus ready for training: doc_id, n_tokens, ids, and text, as the ids decode to it."""
    ranks = read_ranks(vocabulary_path())
    decoded = decode(encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text")
    )
