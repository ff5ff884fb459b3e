"""Periodic runs against a search that compares all words at all distances."""

import random

import numpy as np

from debtscope.llm.periodic_runs import periodic_runs, search
from debtscope.llm.word_grams import WordHashes


def all_runs(words: list[str], shortest: int = 12) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period)."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= shortest:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def repetitive(draw: random.Random) -> list[str]:
    """A made-up document of few words, with copies of what came before and regions of small periods."""
    letters, words = draw.choice(["ab", "abc", "abcdefghijkl"]), []
    size = draw.choice([0, 5, 30, 60, 120, 300])
    while len(words) < size:
        kind = draw.random()
        if kind < 0.3 or not words:
            words += [draw.choice(letters)] * draw.randint(1, 12)
        elif kind < 0.6:
            back = draw.randint(1, min(len(words), 60))
            for _ in range(draw.randint(1, 3 * back)):
                words.append(words[-back])
        else:
            words += draw.choices(letters, k=draw.randint(1, 8))
    return words


def test_all_runs_are_found():
    draw = random.Random(3)
    documents = [repetitive(draw) for _ in range(300)]
    for _ in range(60):  # small periods within larger ones
        block = draw.choices("ab", k=draw.randint(1, 5)) * draw.randint(3, 40) + draw.choices("abc", k=draw.randint(0, 3))
        documents.append((block * draw.randint(1, 5))[: draw.randint(20, 600)] * draw.randint(1, 2))
    fibonacci, longer = ["a"], ["a", "b"]
    while len(longer) < 600:
        fibonacci, longer = longer, longer + fibonacci
    documents.append(longer)
    found = search([" ".join(words) for words in documents], WordHashes(), 12)
    for words, (count, own, kept) in zip(documents, found):
        runs = all_runs(words)
        assert count == len(words)
        assert list(zip(*(part.tolist() for part in own))) == runs
        assert kept == collapsed(words, runs)


def test_long_documents_take_little_time():
    for words in (["a"] * 200_000, (["a"] * 20 + ["b"]) * 10_000, np.arange(200_000).astype(str).tolist() * 2):
        [(count, own, _)] = search([" ".join(words)], WordHashes(), 12)
        assert own[1].max() == count


def test_odd_rows(spark):
    texts = [None, "", " \t ", "one two", "a b c " * 4, "a b c " * 4, "x\x1cy " * 12]
    docs = spark.createDataFrame([(1, t, "n", 7) for t in texts], "doc_id long, text string, runs string, other int")
    out = periodic_runs(docs)
    assert out.columns == ["doc_id", "other", "n_words", "runs", "collapsed"]
    rows = sorted((r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in out.collect())
    assert rows == [
        (0, [], ""), (0, [], ""), (0, [], ""), (2, [], "one two"),
        (12, [(0, 12, 1)], "x\x1cy"), (12, [(0, 12, 3)], "a b c"), (12, [(0, 12, 3)], "a b c"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
