"""Finding and removing personal data, and the words that give it away.

Four kinds of personal data have a fixed form: mail addresses, IP addresses, card numbers and
phone numbers. Words near them can reveal as much, such as a name that always stands beside the
same phone number. So the corpus tells how much each word gives away: how many bits of information
are missing to tell the entity from the word, as texts with the word have both in one sentence more
or less often. A word that leaves one bit open or less, so that the entity can be guessed at least
every second time, is treated as personal data wherever it occurs.

All of it runs as DataFrame expressions. Positions count code points from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.llm.storage import Workspace
from debtscope.sources.tables import read_table

# The forms, with possessive repeats and start conditions so that long runs take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
WORD = r"[\p{L}\p{N}]+"
SENTENCE_END = r"[\r\n]+|(?<=[.!?])\s+(?![0-9(])"  # a phone number may go on after a full stop
ENTITIES = "|".join((FORMS["email"], FORMS["ip"], FORMS["phone"], r"[0-9](?:[ -]?[0-9]){15,}+"))
UNCERTAINTY = 1.0  # bits that are missing to tell an entity from a personal word, at most
EVIDENCE = 3  # different texts that must have such a word with the entity
SHINGLE = r"(?<!\S)(?=(\S+(?:\s+\S+){0,4}))"  # every five words in a row, also where they overlap
SAMPLES = 4  # smallest hashes by which near copies are told

SPAN = "array<struct<start:int,end:int,value:string>>"


def _located(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern`` with their positions, from the lengths of the matches and of what lies between."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)

    def step(state: Column, match: Column) -> Column:
        start = state["end"] + F.length(F.element_at(between, F.size(state["spans"]) + 1))
        end = start + F.length(match)
        span = F.struct(start.alias("start"), end.alias("end"), match.alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(SPAN)
    spans = F.aggregate(found, F.struct(F.lit(0).alias("end"), nothing.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(nothing)


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double, less 9 if over 9."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int") * (1 + at % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def personal_spans(kind: str, text: Column) -> Column:
    """The spans of one of ``FORMS``: leftmost matches that do not overlap, less the invalid ones."""
    return F.filter(_located(text, F.lit(FORMS[kind])), lambda s: _valid(kind, s["value"]))


def different_texts(texts: DataFrame) -> DataFrame:
    """(doc): documents of ``texts`` that are no near copies of one another, for each group one of them.

    What counts is the text apart from sentences with digits or addresses, where there is any. Of each
    document, the five words with the smallest hash are looked at, for ``SAMPLES`` ways of hashing. It stays
    if no document with a smaller key has the same ones in any of them. Near copies hardly ever pass
    all of these tests, and other texts seldom fail one.
    """
    other = F.array_join(F.filter(F.split("text", SENTENCE_END), lambda s: ~s.rlike("[@0-9]")), " ")
    body = F.when(other.rlike(r"\S"), other).otherwise(F.col("text"))
    shingles = texts.select("doc", F.regexp_extract_all(body, F.lit(SHINGLE), F.lit(1)).alias("shingles"))
    hashed = lambda way: lambda shingle: F.xxhash64(shingle, F.lit(way))
    smallest = [F.array_min(F.transform("shingles", hashed(way))) for way in range(SAMPLES)]
    samples = shingles.select("doc", F.posexplode(F.array(*smallest)).alias("way", "shingle"))
    first = samples.groupBy("way", "shingle").agg(F.min("doc").alias("doc"))
    return first.groupBy("doc").count().where(F.col("count") == SAMPLES).select("doc")


def revealing_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, terms): for each document, the words in it that give away an entity somewhere in the corpus.

    The evidence must come from texts that are no near copies. A line that otherwise different texts
    share is full evidence.
    """
    texts = docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    sentences = texts.where(F.col("text").rlike("[@0-9]")).select("doc", F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
    found = F.concat(*(personal_spans(kind, F.col("sentence")) for kind in FORMS))
    entities = F.array_distinct(F.transform(found, lambda s: F.lower(s["value"])))
    words = F.regexp_extract_all(F.lower(F.regexp_replace("sentence", ENTITIES, " ")), F.lit(WORD), F.lit(0))
    all_words = texts.select("doc", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("term"))
    with Workspace(docs.sparkSession) as work:
        seen = work.keep(sentences.where(F.col("sentence").rlike("[@0-9]")).select("doc", "sentence", F.explode(entities).alias("entity")))
        often = seen.groupBy("entity").agg(F.count_distinct("doc").alias("texts")).where(F.col("texts") >= EVIDENCE)
        together = work.keep(
            seen.join(often.select("entity"), "entity").select("doc", "entity", F.explode(F.array_distinct(words)).alias("term")).distinct()
        )
        different = different_texts(texts.join(together.select("doc").distinct(), "doc", "left_semi")).withColumn("different", F.lit(1))
        suspects = (
            together.join(different, "doc", "left")
            .groupBy("entity", "term")
            .agg(F.count("*").alias("texts"), F.count("different").alias("different"))
            .where(F.col("different") >= EVIDENCE)
            .groupBy("term")
            .agg(F.max("texts").alias("texts"))
        )
        spread = all_words.groupBy("term").agg(F.count("*").alias("all_texts"))  # added up in each task first
        missing = F.log2(F.col("all_texts") / F.col("texts"))
        revealing = work.keep(work.keep(suspects).join(spread, "term").where(missing <= UNCERTAINTY).select("term"))
        return work.outlive(all_words.join(revealing, "term").groupBy("doc").agg(F.collect_set("term").alias("terms")))


def find_personal_data(docs: DataFrame, revealing: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add a column ``personal``: a struct with the spans of each kind, and of revealing words as ``term``.

    Null texts have no spans. ``revealing`` is the table of ``revealing_words``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    terms = F.array_join("__terms", "|")  # words are letters and digits only, so they need no escaping
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), terms, F.lit(r")(?![\p{L}\p{N}])"))
    named = F.when(F.col("__terms").isNull(), F.array().cast(SPAN)).otherwise(_located(whole, pattern))
    spans = F.struct(*(personal_spans(kind, whole).alias(kind) for kind in FORMS), named.alias("term"))
    known = revealing.select(F.col("doc").alias("__doc"), F.col("terms").alias("__terms"))
    joined = docs.join(known, F.col(key) == F.col("__doc"), "left")
    return joined.withColumn("personal", spans).select(*(c for c in docs.columns if c != "personal"), "personal")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What personal data each document holds, and where.

    Returns doc_id; n_email, n_ip, n_card and n_phone; base_sha256, a digest of their spans; and
    spans, those and the revealing words as kind:start:end, by kind and start.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, revealing_words(docs))

    def listed(*kinds: str) -> Column:
        place = lambda kind: lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.concat(*(F.transform(F.col(f"personal.{kind}"), place(kind)) for kind in kinds)), ",")

    return found.select(
        "doc_id",
        *(F.size(f"personal.{kind}").cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(listed(*FORMS).cast("binary"), 256).alias("base_sha256"),
        listed(*FORMS, "term").alias("spans"),
    )


def redact(text: Column, personal: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``[email]``; revealing words become ``[term]``.

    Where spans overlap, the one that starts first is named and all that they cover goes.
    """
    tag = lambda kind: lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    tagged = [F.transform(personal[kind], tag(kind)) for kind in (*FORMS, "term")]
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        fresh = F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        overlaps = span["start"] < state["end"]
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"), F.when(overlaps, state["parts"]).otherwise(fresh).alias("parts")
        )

    finish = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["end"] + 1, F.length(text)))
    spans = F.array_sort(F.concat(*tagged))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data and revealing words redacted, and ``n_chars`` to match."""
    found = find_personal_data(docs, revealing_words(docs))
    clean = found.withColumn("text", redact(F.col("text"), F.col("personal")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
