import hashlib
import random
import re

import numpy as np
import pytest

from debtscope.llm import repeated_passages


def expected(docs, window):
    """The definition, word for word: (n_words, n_removed, kept) by document."""
    first, texts = {}, {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in docs}
    for doc in sorted(texts):
        for start in range(len(texts[doc]) - window + 1):
            first.setdefault(tuple(texts[doc][start : start + window]), (doc, start))
    out = {}
    for doc, words in texts.items():
        gone = set()
        for start in range(len(words) - window + 1):
            if first[tuple(words[start : start + window])] < (doc, start):
                gone.update(range(start, start + window))
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(["a", "b", "the", "É", "x y", "w1", "Zz"]) + str(rng.randint(0, 40)) for _ in range(n))
    shared = [say(n) for n in (19, 20, 21, 45, 70)]
    texts = [f"{say(rng.randint(0, 40))}\n{rng.choice(shared)}\t{say(rng.randint(0, 30))} {rng.choice(shared)}" for _ in range(60)]
    texts += [None, "", "  \n ", "one", "to " * 200, "to " * 25, "a b " * 60, shared[4], shared[4], say(3_000)]
    return list(enumerate(texts, start=-3))


def test_matches_the_definition(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3_000)  # several blocks
    df = spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id long, text string, block int, gram string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(df).collect()}
    assert found == expected(docs, 20)

    df.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r.doc_id: r.kept_sha256 for r in repeated_passages.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert digests == {d: hashlib.sha256(kept.encode()).hexdigest() for d, (_, _, kept) in found.items()}


def test_shorter_windows(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(df, window=6, phrase=3).collect()}
    assert found == expected(docs, 6)


def test_every_window_has_a_landmark():
    words = np.random.default_rng(1).integers(0, 9, 500).astype(np.uint64)
    places, _ = repeated_passages.landmarks(words, 20, 5)
    assert places[0] <= 15 and places[-1] >= 480 and np.diff(places).max() <= 16


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_and_missing_keys(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(5, passage), (5, passage), (None, f"x {passage}"), (None, f"x {passage}"), (7, passage)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept) for r in found) == [(0, 30, "x"), (0, 30, "x"), (5, 0, passage), (5, 0, passage), (7, 30, "")]
