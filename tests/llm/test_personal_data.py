"""Replacement of personal data.  All names, numbers and addresses here are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerline.llm.pii import replace_personal_data, surrogates
from tests.llm.rows import documents


def test_values_keep_kind_format_and_identity(spark):
    rows = [(1, "Write to Anna.Berg@firma.example or call +49 (030) 555 0199 now."), (2, "anna.berg@firma.example wrote; Mrs Clara Holt agreed."),
            (3, "Mr Otto Holt and Frau Ärmel, card 4111 1111 1111 1111, host 10.1.2.3."), (4, None), (5, ""), (6, "Nothing here."), (6, "Nothing here.")]
    docs = documents(spark, rows)
    out = replace_personal_data(docs, "secret")
    assert out.columns == docs.columns
    text = {r["doc_id"]: r["text"] for r in out.collect()}
    assert out.count() == len(rows)
    assert (text[4], text[5], text[6]) == (None, "", "Nothing here.")
    for i, value in ((1, "Berg"), (1, "0199"), (2, "berg"), (2, "Clara"), (2, "Holt"), (3, "Otto"), (3, "Ärmel"), (3, "4111"), (3, "10.1.2.3")):
        assert value not in text[i]
    address = re.compile(r"[^\s@]+@[\w.]+\w")
    assert address.search(text[1])[0].lower() == address.search(text[2])[0].lower()
    assert re.search(r"call \+49 \(\d{3}\) \d{3} \d{4} now\.$", text[1])
    assert re.search(r"card \d{4} \d{4} \d{4} \d{4}, host (\d{1,3}\.){3}\d{1,3}\.$", text[3])
    assert re.search(r"Mrs \w+ (\w+)", text[2])[1] == re.search(r"Mr \w+ (\w+)", text[3])[1]
    assert replace_personal_data(docs.limit(0), "secret").count() == 0


def test_distinct_values_stay_distinct(spark):
    rows = [(i, f"Mr Karl{chr(97 + i % 26)}{chr(97 + i // 26)} Test said") for i in range(300)]
    names = [r["text"].split()[1] for r in replace_personal_data(documents(spark, rows), "k").collect()]
    assert len(set(names)) == len(rows)


def test_further_mentions_get_the_same_name(spark):
    rows = [(1, "Mr. John Smith called. Later Smith said that John Smith agreed. SMITH's smith left."), (2, "Dr. Anna Weber and Prof. Dr. J. O'Neil met; Weber's plan, O'Neil's idea."),
            (3, "John Smith is not known here.")]
    text = {r["doc_id"]: r["text"] for r in replace_personal_data(documents(spark, rows), "k").collect()}
    first, last = re.match(r"Mr\. (\w+) (\w+) called", text[1]).groups()
    assert {first, last}.isdisjoint({"John", "Smith"})
    assert text[1] == f"Mr. {first} {last} called. Later {last} said that {first} {last} agreed. {last.upper()}'s smith left."
    first, last, other = re.match(r"Dr\. (\w+) (\w+) and Prof\. Dr\. J\. (\w+) met", text[2]).groups()
    assert {first, last, other}.isdisjoint({"Anna", "Weber", "O"})
    assert text[2].endswith(f"; {last}'s plan, {other}'s idea.")
    assert text[3] == rows[2][1]


def test_phone_numbers_in_pairs_and_in_one_piece(spark):
    numbers = ["01 23 45 67 89", "+33 6 12 34 56 78", "5551234567", "+15551234567", "+123456789012345"]
    others = ["0.5551234567", "1700000000", "id_5551234567"]
    text = [r["text"] for r in replace_personal_data(documents(spark, [f"call {n} now" for n in numbers + others]), "k").orderBy("doc_id").collect()]
    for number, new in zip(numbers, text, strict=False):
        assert number not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {number} now")
    assert text[2][5:15] == text[3][7:17]
    assert text[len(numbers):] == [f"call {n} now" for n in others]


def test_more_values_than_one_round_can_name(spark):
    values = spark.range(70_000).select(F.lit("given_f").alias("kind"), F.concat(F.lit("q"), "id").alias("norm"))
    addresses = spark.range(60_000).select(F.lit("email").alias("kind"), F.concat(F.lit("a@x"), "id", F.lit(".example")).alias("norm"))
    drawn = surrogates(values.unionByName(addresses), "k")
    assert drawn.count() == drawn.select("kind", "body").distinct().count() == 130_000


def test_secrets_of_any_length(spark):
    secrets = ["0a" * 16, "3F" * 100, "7b" * 2_000]
    text = [r["text"] for r in replace_personal_data(documents(spark, [f"key {s}." for s in secrets]), "k").orderBy("doc_id").collect()]
    for secret, new in zip(secrets, text, strict=True):
        assert re.fullmatch(r"key [0-9A-Fa-f]+\.", new) and len(new) == len(secret) + 5 and secret not in new
