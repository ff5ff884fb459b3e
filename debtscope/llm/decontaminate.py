"""Finding benchmark passages in training documents with a positional inverted index.

The index has one posting (term, document, position) for each document word that any test phrase
uses. A run of ten phrase words can only occur where its rarest words do, so the search starts from
the postings of the two rarest words of each run: a posting's position less its word's offset in
the phrase says where the phrase would begin, and both lists must agree on that. The remaining
words are looked up only there. All of it is joins and aggregations on fine-grained keys, so
neither a common word nor a much-copied passage gathers in one task.

Words are runs of letters and digits, and of any characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debtscope.llm.storage import Workspace
from debtscope.sources.tables import read_table

WINDOW = 10  # words of a phrase that must follow each other to count as a match
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEEDS = 2  # rarest words of a run whose postings are intersected first: the first and the last by rank


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all else unchanged."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column) -> Column:
    """The words as written; the first and last entries may be empty. Null text gives one empty entry."""
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)


def word_count(text: Column) -> Column:
    parts = split_words(text)
    blank = lambda at: (F.element_at(parts, at) == "").cast("int")
    return F.when(F.size(parts) == 1, 1 - blank(1)).otherwise(F.size(parts) - blank(1) - blank(-1)).cast("long")


def phrases_of(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """(phrase, words) for each distinct sequence of words; items without words have none."""
    words = F.filter(split_words(ascii_lower(F.col(text))), lambda w: w != "")
    return items.select(words.alias("words")).where(F.size("words") > 0).distinct().select(
        F.monotonically_increasing_id().alias("phrase"), "words"
    )


def document_key(doc: str = "doc_id", text: str = "text") -> Column:
    """What tells documents apart: id and text. Never null; rows equal in both are one document."""
    part = lambda column: F.lpad(F.hex(F.xxhash64(column)), 16, "0")
    return F.unhex(F.concat(part(doc), part(text)))


def build_postings(docs: DataFrame, terms: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(term, doc, pos) for every document word that ``terms`` lists; repeated rows of a document repeat them."""
    words = docs.select(F.col(doc).alias("doc"), F.posexplode(split_words(F.col(text))).alias("pos", "word"))
    return words.select(ascii_lower(F.col("word")).alias("term"), "doc", "pos").join(terms, "term")


def phrase_matches(postings: DataFrame, phrases: DataFrame, work: Workspace, window: int = WINDOW) -> DataFrame:
    """Where phrases occur word for word: (doc, phrase, pos), one row for each matched word.

    A match is a run of ``window`` phrase words, or the whole phrase if it is shorter. Postings may
    repeat: what counts is which words agree, not how many postings do.
    """
    run = F.least(F.size("words"), F.lit(window))
    entries = work.keep(phrases.select("phrase", run.alias("run"), F.size("words").alias("size"), F.posexplode("words").alias("at", "term")))
    frequency = postings.groupBy("term").agg(F.count("*").alias("found"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - F.col("run") + 1), F.least(F.col("at"), F.col("size") - F.col("run")))
    in_run = entries.join(frequency, "term", "left").withColumn("start", F.explode(starts))
    rarest = F.row_number().over(Window.partitionBy("phrase", "start").orderBy(F.coalesce("found", F.lit(0)), "at"))
    seeds = work.keep(in_run.withColumn("rank", rarest).where(F.col("rank") <= SEEDS).select("phrase", "start", "run", "at", "term", "rank"))
    needed = seeds.groupBy("phrase", "start", "run").agg(F.max("rank").alias("needed"))

    aligned = postings.join(seeds.select("phrase", "at", "term").distinct(), "term").select(
        "doc", "phrase", (F.col("pos") - F.col("at")).alias("shift"), "at"
    )
    agreeing = (
        aligned.join(seeds.select("phrase", "at", "start", "rank"), ["phrase", "at"])
        .groupBy("doc", "phrase", "shift", "start")
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .join(needed, ["phrase", "start"])
        .where((F.col("first") == 1) & (F.col("last") == F.col("needed")))
    )
    candidates = work.keep(agreeing.select("doc", "phrase", "shift", "start", "run"))

    expected = (
        candidates.select("doc", "phrase", "shift", F.explode(F.sequence("start", F.col("start") + F.col("run") - 1)).alias("at"))
        .distinct()
        .join(entries, ["phrase", "at"])
        .select("doc", (F.col("shift") + F.col("at")).alias("pos"), "term", "phrase", "shift", "at", "run")
    )
    there = postings.join(work.keep(candidates.select("doc").distinct()), "doc", "left_semi")
    found = expected.join(there, ["doc", "pos", "term"]).distinct()
    # Words found side by side share the difference between their offset and their rank.
    diagonal = Window.partitionBy("doc", "phrase", "shift")
    island = F.col("at") - F.row_number().over(diagonal.orderBy("at"))
    length = F.count("*").over(Window.partitionBy("doc", "phrase", "shift", "island"))
    return found.withColumn("island", island).withColumn("length", length).where("length >= run").select("doc", "phrase", "pos")


def proximity_matches(postings: DataFrame, phrases: DataFrame, within: int = 50, rarest: int = 3) -> DataFrame:
    """Documents that have a phrase's rarest distinct words close together, in any order: (doc, phrase, pos).

    ``pos`` is an occurrence of the rarest word with the others at most ``within`` words away. It
    finds rephrased items, which have no run of equal words. Words that no document has are passed
    over; phrases with fewer distinct words need all of theirs.
    """
    frequency = postings.groupBy("term").agg(F.count("*").alias("found"))
    words = phrases.select("phrase", F.explode(F.array_distinct("words")).alias("term")).join(frequency, "term")
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy("found", "term"))
    chosen = words.withColumn("rank", rank).where(F.col("rank") <= rarest)
    needed = chosen.groupBy("phrase").agg((F.count("*") - 1).alias("others"))
    hits = postings.join(chosen.select("phrase", "term", "rank"), "term")
    cell = F.floor(F.col("pos") / within)
    centre = hits.where("rank = 1").select("phrase", "doc", F.col("pos").alias("centre"), F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    other = hits.where("rank > 1").select("phrase", "doc", cell.alias("cell"), "rank", "pos")
    near = (
        centre.join(other, ["phrase", "doc", "cell"], "left")
        .groupBy("phrase", "doc", "centre")
        .agg(F.count_distinct(F.when(F.abs(F.col("pos") - F.col("centre")) <= within, F.col("rank"))).alias("beside"))
    )
    return near.join(needed, "phrase").where("beside = others").select("doc", "phrase", F.col("centre").alias("pos"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document that holds test passages: (doc, n_hit, items), ``doc`` being its ``document_key``.

    ``n_hit`` counts the document's words inside any passage, ``items`` lists the ids of the items
    that the passages come from, as sorted strings; items without an id are left out of the list.
    Null texts have no words. Rows that repeat a document count as one document.
    """
    with Workspace(docs.sparkSession) as work:
        phrases = work.keep(phrases_of(items))
        terms = work.keep(phrases.select(F.explode("words").alias("term")).distinct())
        postings = work.keep(build_postings(docs.select(document_key().alias("doc"), "text"), terms, "doc"))
        matches = work.keep(phrase_matches(postings, phrases, work, window))
        words = F.filter(split_words(ascii_lower(F.col("text"))), lambda w: w != "")
        ids = items.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).join(phrases, "words")
        hit = matches.select("doc", "pos").distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
        named = matches.select("doc", "phrase").distinct().join(ids, "phrase").groupBy("doc").agg(
            F.array_sort(F.collect_set("item")).alias("items")
        )
        return work.outlive(hit.join(named, "doc").select("doc", "n_hit", "items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stems from the benchmark.

    Returns doc_id; n_words; n_hit, the words inside a passage of ten or more benchmark words;
    n_items, the items concerned; items_sha256, a digest of their ids; and contaminated.
    """
    docs = read_table(spark, data_dir, "documents")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", word_count(F.col("text")).alias("n_words"), document_key().alias("doc"))
        .join(found, "doc", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they are."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select(F.col("doc").alias("__doc")), document_key() == F.col("__doc"), "left_anti")
