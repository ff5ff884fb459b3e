"""Encoding by lower-case words: equal to the tokenizers library, text by text."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from debtscope.llm import word_bpe
from tests.conftest import data_dir

# Made up: blanks of all kinds, special tokens, letters whose lower case depends on neighbours, and no words at all.
ODD = [
    None, "", "   ", "I'LL say 'S, don'T", "<|startoftext|>a<|endoftext|>b <|STARTOFTEXT|>", "<|endof<|endoftext|>text|>",
    "aaaaaaaaaaaaaaa", "aab" * 400, "ΑΣ ΑΣΑ İstanbul ß ǅ", "\x85\xa0　x\x1c\x1dy​", "é ́", "日本語テキスト漢字", "😀👩‍👩‍👧",
    "a\x1cb\x0bc\x00d", "repeated", "repeated",
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(word_bpe.vocabulary_path(), encoding="utf-8") as file:
        return file.read()


def test_every_text_is_encoded_as_the_library_does(vocabulary):
    draw = random.Random(5)
    texts = [t or "" for t in ODD]
    texts += ["".join(draw.choice("aabcdeinorst") for _ in range(draw.randint(1, 14))) for _ in range(5_000)]
    texts += ["".join(chr(draw.choice([draw.randint(0, 0x2FF), draw.randint(0x300, 0xD7FF)])) for _ in range(10)) for _ in range(500)]
    library = Tokenizer.from_str(vocabulary)
    found = word_bpe.WordCodec(vocabulary).encode(texts)
    for text, ids in zip(texts, found):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_both_ways_of_merging_agree(vocabulary):
    merges = word_bpe.WordCodec(vocabulary)._merges
    words = ["a", "aaaa", "abcabcabc", "thethethe", "international", "qzxqzx"]
    assert [x.tolist() for x in merges.merge_all(words)] == [merges.merge(w).tolist() for w in words]


def test_rows_keep_their_columns(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)], "doc_id long, text string, ids string, decoded int")
    out = word_bpe.decode(word_bpe.encode(docs, vocabulary), vocabulary)
    assert out.columns == ["doc_id", "ids", "decoded"]
    library = Tokenizer.from_str(vocabulary)
    for row in out.collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert word_bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_documents(spark, vocabulary):
    folder = data_dir("sf0.001")
    library = Tokenizer.from_str(vocabulary)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = word_bpe.encode_lower_case(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))
