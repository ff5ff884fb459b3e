import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from debtscope.llm import decontaminate
from debtscope.llm.storage import Workspace

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    out = {}
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            n = min(10, len(p))
            for start in range(len(p) - n + 1) if n else ():
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == p[start : start + n]:
                        hit.update(range(at, at + n))
                        ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(ids), digest, bool(hit))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    vocabulary = ["the", "of", "Über", "über", "É", "a1", "cat", "dog", "runs", "to", "sea", "x-ray", "rare"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.randint(10, 25))) for i in range(12)]
    items += [(12, items[0][1]), (13, "Short one"), (14, ""), (15, None), (16, "the " * 12), (100, items[1][1].upper())]
    docs = [(i, say(rng.randint(0, 60))) for i in range(30)]
    docs += [(i, f"{say(5)}\n{items[i % 12][1]}, {say(4)} {items[(i + 1) % 12][1][:60]}") for i in range(30, 60)]
    docs += [(60, None), (61, ""), (62, " ... "), (63, "the " * 30), (64, "A short ONE."), (65, "Short, one"), (66, items[0][1] * 40)]
    return docs, items


def test_matches_brute_force(spark, tables, tmp_path):
    docs, items = tables
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = decontaminate.contaminated_documents(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected(docs, items)


def test_repeated_and_null_ids_match_brute_force(spark, tables, tmp_path):
    docs, items = tables
    docs = [*docs, *docs[20:45], *docs[20:45], docs[66], (40, docs[3][1]), (3, docs[40][1])]
    docs += [(None, text) for _, text in docs[25:35]] + [(None, docs[30][1]), (None, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    each = [(doc, *expected([(doc, text)], items)[doc]) for doc, text in docs]
    rows = decontaminate.contaminated_documents(spark, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, each))
    kept = decontaminate.remove_contaminated(spark, df, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(repr(d) for d, e in zip(docs, each) if not e[-1])


def test_removal_keeps_clean_documents_and_their_columns(spark, tables, tmp_path):
    docs, items = tables
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    df = spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id long, text string, term string, pos int")
    kept = decontaminate.remove_contaminated(spark, df, str(tmp_path))
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, v in expected(docs, items).items() if not v[-1]}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(docs, items).collect() == []


def test_rare_words_close_together(spark):
    docs = spark.createDataFrame(
        [(1, "violet then a zebra and the quartz"), (2, "violet " + "the " * 80 + "zebra quartz"), (3, "zebra quartz")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(1, "the quartz of a violet zebra")], "item_id long, text string")
    with Workspace(spark) as work:
        phrases = work.keep(decontaminate.phrases_of(items))
        terms = phrases.select(F.explode("words").alias("term")).distinct()
        postings = decontaminate.build_postings(docs, terms)
        found = decontaminate.proximity_matches(postings, phrases, within=10).select("doc").distinct().collect()
    assert [r.doc for r in found] == [1]
