import hashlib
import re

import pytest
from pyspark.sql import functions as F

from debtscope.llm import privacy

# All personal data here is made up for the test.
TEXTS = {
    1: "Mail a.b@x.example.com, or a@b.cd_e@f.gh and +1 (202) 555-0199 now.",
    2: None,
    3: "",
    4: "10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0255 1.2.3",
    5: "Card 4111 1111 1111 1111, bad 4111 1111 1111 1112; é😀 4111-1111-1111-1111 and 12 34",
    6: "x@y no@dot. @a.b a@@b.c %@1.2 a@b.c@d.e +12 +1234567 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    7: "9" * 50_000 + " " + "a" * 50_000 + "@b.example",
    8: "1 2-" * 20_000 + "+" + "1" * 15 + "(.-",
    9: "+1 202 555 0143, +1 202 555 0143; 192.168.1.1",
}
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def spans(kind, text):
    for m in re.finditer(FORMS[kind], text or ""):
        digits = re.sub("[^0-9]", "", m[0])
        if kind == "ip" and max(map(int, m[0].split("."))) > 255:
            continue
        if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
            continue
        if kind == "phone" and not 8 <= len(digits) <= 15:
            continue
        yield f"{kind}:{m.start()}:{m.end()}"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "made up") for k, t in TEXTS.items()], "doc_id long, text string, personal string")


def test_forms_match_plain_patterns(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = privacy.personal_data_in_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        by_kind = {k: list(spans(k, TEXTS[r.doc_id][:60_000] if r.doc_id == 7 and k == "email" else TEXTS[r.doc_id])) for k in FORMS}
        if r.doc_id == 7:  # the plain pattern takes quadratic time here
            by_kind["email"] = ["email:50001:100011"]
        joined = ",".join(s for k in FORMS for s in by_kind[k])
        assert r.spans == joined
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(by_kind[k]) for k in FORMS]


def test_words_that_reveal_an_entity(spark):
    around = ["call {} on", "ask for {} at", "our {} answers", "reach {} under", "{} has"]
    texts = [f"{a.format('Zamira')} +1 202 555 0100 {b}" for a, b in zip(around, "abcde")]
    texts += ["Zamira sang.", "The weather on Monday was fine."] + [f"we call and ask for our number {i}" for i in range(20)]
    texts += ["Quolda waits by 10.1.1.1 for the train"] * 9  # copies are one piece of evidence
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc: r.terms for r in privacy.revealing_words(df).collect()}
    assert found == {i: ["zamira"] for i in range(6)}
    clean = privacy.remove_personal_data(spark, df, "").orderBy("doc_id").collect()
    assert clean[0].text == "call [term] on [phone] a"
    assert clean[5].text == "[term] sang."
    assert clean[6].text == texts[6]
    assert clean[-1].text == "Quolda waits by [ip] for the train"


def test_a_contact_line_shared_by_different_texts(spark):
    line = "For questions about this text write to our colleague Jorunn Qvale, press@office.example, at the office."  # made up
    topics = ["Rain fell on the hills all night", "Two ships left port at dawn", "A new bridge opens in spring", "Bakers want cheaper flour"]
    texts = [f"{topic}.\n{line}" for topic in topics]
    plain = line.replace("Jorunn Qvale, press@office.example, ", "")
    texts += [f"{plain} {word} {word} {word} {word} {word} {word}" for word in ("one", "green", "seven", "lamp", "tree")]
    copied = "Wendel Okpara sells old clocks and maps and answers mail sent to shop@clocks.example within one or two working days"  # made up
    texts += [f"{copied} {'and a few more words of no weight ' * 4}{end}" for end in ("a", "b", "c", "d", "e")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc: sorted(r.terms) for r in privacy.revealing_words(df).collect()}
    assert found == {i: ["jorunn", "qvale"] for i in range(4)}


def test_redaction_keeps_columns_and_counts_characters(spark, docs):
    df = docs.withColumn("n_chars", F.length("text").cast("long"))
    out = privacy.remove_personal_data(spark, df, "")
    assert out.columns == df.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[1].text == "Mail [email], or [email][email] and [phone] now."
    assert rows[1].n_chars == len(rows[1].text)
    assert rows[2].text is None and rows[3].text == ""
    assert rows[9].text == "[phone], [phone]; [ip]"


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert privacy.remove_personal_data(spark, df, "").collect() == []
