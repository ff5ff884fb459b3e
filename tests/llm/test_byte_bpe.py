import hashlib
import os

import numpy as np
import pytest
import tiktoken

from debtscope.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.vocabulary_path())


TEXTS = {
    1: "Hello world, it's 12 o'clock.",
    2: None,
    3: "",
    4: "word " * 500 + "\n\n  end  ",
    5: "a" * 3_000 + " tail",
    6: " " * 2_000 + "x" + "\t" * 1_500,
    7: "日本語の文章です。" * 200,
    8: "é́😀 <|endoftext|> ñ" * 150,
    9: "1234567890" * 300,
    10: "a b" * 700,
}


def expected(ranks, text):
    plain = tiktoken.Encoding("t", pat_str=byte_bpe.PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    return plain.encode_ordinary(text or "")


@pytest.mark.parametrize("chunk, overlap", [(32_768, 1_024), (64, 16), (100, 7)])
def test_chunks_encode_as_the_whole_text(spark, ranks, chunk, overlap):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in TEXTS.items()], "doc_id long, text string, ids string")
    encoded = byte_bpe.encode(docs, ranks, chunk=chunk, overlap=overlap)
    rows = byte_bpe.decode(encoded, ranks).collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == expected(ranks, TEXTS[r.doc_id]), r.doc_id
        assert bytes(r.decoded).decode() == (TEXTS[r.doc_id] or "")


def test_every_row_has_its_ids_where_keys_repeat(spark, ranks):
    texts = [TEXTS[4], TEXTS[4], TEXTS[7], TEXTS[5], TEXTS[5], TEXTS[1]]
    docs = [(key, text) for key in (1, None) for text in texts]
    encoded = byte_bpe.encode(spark.createDataFrame(docs, "doc_id long, text string"), ranks, chunk=64, overlap=16)
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect()]
    assert sorted(map(repr, found)) == sorted(repr((key, expected(ranks, text))) for key, text in docs)


def test_digests_of_documents(spark, ranks, tmp_path):
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in byte_bpe.encode_documents(spark, str(tmp_path)).collect():
        ids = expected(ranks, TEXTS[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_no_documents(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).collect() == []


def test_chunks_never_end_after_white_space():
    """A vocabulary with a token for two line ends shows where these were split."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    codec, text = byte_bpe.Codec(ranks), "one two\n\nthree  four\n\n\nfive " * 30
    assert all(codec.encode_in_steps(text, step) == codec.encode(text) for step in range(5, 60))
