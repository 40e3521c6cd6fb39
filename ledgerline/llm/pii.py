"""Personal data in texts, replaced by made-up values of the same kind and format.

A replacement depends on a secret key and the value alone, so one person's address gets
the same replacement everywhere, however it is written.  Replacements are checked against
each other and against the real values; whatever collides is drawn again.  Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import saved

#: Forms of address before a name.
MALE_TITLES = ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don", "Господин", "г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña", "Госпожа", "г-жа")
OTHER_TITLES = ("Dr", "Doctor", "Doktor", "Docteur", "Doctora", "Dra", "Prof", "Professor", "Professeur", "Profesor", "Mx", "Доктор", "Профессор")
TITLES = MALE_TITLES + FEMALE_TITLES + OTHER_TITLES
_TITLES = r"(?<![\p{L}-])(?:" + "|".join(TITLES) + r")\.? "
#: A first name or an initial.
_FIRST = r"\p{Lu}(?:\.|[\p{L}'’-]{1,30})"
#: A capitalised word without the English genitive ending.
_NAME = r"\p{Lu}\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++)*+"
_NAME_WORD = rf"(?<![\p{{L}}'’-]){_NAME}"
#: Phone numbers in groups; in pairs with a country code and without; in one piece with a country code and without.
_PHONES = (r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{4}", r"\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d(?:[ .-]?\d{2}){4}",
           r"0\d(?:[ .-]\d{2}){4}", r"\+\d{8,15}", r"(?<![\p{L}_]|\d[.,])[02-9]\d{9}(?![\p{L}_]|[.,]\d)")

#: Kinds of values and their patterns; at one place the first that fits counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])(?<=\d)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": rf"(?<![\d+])(?:{'|'.join(_PHONES)})(?!\d)",
    "name": rf"(?=\p{{Lu}}['’-]?\p{{L}})(?:(?<={_TITLES})|(?<={_TITLES}{_FIRST} ))(?!(?:{'|'.join(TITLES)})(?!\p{{L}})){_NAME}",
}
PATTERN = "|".join(PATTERNS.values())

_SYLLABLES = ("ba", "den", "fi", "gol", "hu", "ka", "lem", "mi", "nor", "pe", "ras", "so", "tal", "ve", "wi", "zu")
_LATIN, _CYRILLIC, _GREEK = "abdefghiklmnoprstuvwz", "абдефгхиклмнопрстувжз", "αβδεφγηικλμνοπρστυωχζ"


def _may_hold(text: Column) -> Column:
    """Cheap test that every text with a value passes: a digit, an @ or a form of address."""
    titles = {t for t in TITLES if not any(t != u and t.startswith(u) for u in TITLES)}
    return F.coalesce(reduce(lambda found, t: found | text.contains(t), sorted(titles), text.rlike(r"[@\d]")), F.lit(False))


def _is(kind: str, value: Column) -> Column:
    """Whether a found value is wholly of this kind."""
    shape = {"email": "@", "secret": "^[0-9A-Fa-f]{32,}$", "iban": r"^[A-Z]{2}\d{2}", "ip": r"^\d{1,3}(\.\d{1,3}){3}$",
             "card": r"^\d([ -]?\d){12,18}$", "phone": r"^[+(\d]"}[kind]
    return value.rlike(shape)


def _is_name(kind: Column) -> Column:
    return kind.isin("given_f", "given_m", "given_x", "surname")


def _letters(hexed: Column) -> Column:
    return F.translate(hexed, "0123456789abcdef", "bcdfghjklmnpqrst")


def _digits(hexed: Column) -> Column:
    return F.translate(hexed, "abcdef", "294618")


def _refilled(value: Column, digits: Column, letters: Column) -> Column:
    """The value with its digits and letters replaced one by one; other characters stay."""
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(digits, i + 1, 1))
                                    .when(c.rlike(r"^\p{L}$"), F.substring(letters, i + 1, 1)).otherwise(c)), "")


def _checked(digits: Column) -> Column:
    """Digits with the last one replaced by the Luhn check digit."""
    body = F.reverse(F.substring(digits, F.lit(1), F.length(digits) - 1))
    doubled = F.transform(F.split(body, ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
                          .otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.concat(F.reverse(body), F.pmod(-total, F.lit(10)).cast("string"))


def _body(key: str, kind: Column, norm: Column, attempt: Column) -> Column:
    """The keyed replacement of a normalised value."""
    def keyed(i: int) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(i)), kind, norm, attempt.cast("string")), 256)
    hexed = F.concat(keyed(0), keyed(1))
    byte = lambda i: F.conv(F.substring(hexed, 2 * i + 1, 2), 16, 10).cast("int")
    syllable = lambda i: F.element_at(F.array(*map(F.lit, _SYLLABLES)), byte(i) % len(_SYLLABLES) + 1)
    # Each attempt adds two syllables to a name and a digit to a host, so that there are ever more of them to draw.
    more = F.array_join(F.transform(F.sequence(F.lit(0), 2 * attempt), lambda i: F.when(i > 0, F.element_at(
        F.array(*map(F.lit, _SYLLABLES)), F.conv(F.substring(hexed, 2 * i + 21, F.lit(2)), 16, 10).cast("int") % len(_SYLLABLES) + 1)).otherwise("")), "")
    stem = F.concat(syllable(0), syllable(1), more)
    latin = (F.when(kind == "given_f", F.concat(stem, F.lit("na"))).when(kind == "given_m", F.concat(stem, F.lit("rt")))
             .otherwise(F.concat(stem, syllable(2), syllable(3))))
    name = (F.when(norm.rlike(r"\p{IsCyrillic}"), F.translate(latin, _LATIN, _CYRILLIC))
            .when(norm.rlike(r"\p{IsGreek}"), F.translate(latin, _LATIN, _GREEK)).otherwise(latin))
    local = _refilled(F.substring_index(norm, "@", 1), _digits(hexed), _letters(hexed))
    host = F.concat(F.lit("@mail"), F.substring(_digits(F.reverse(hexed)), F.lit(1), 3 + attempt), F.lit(".example."),
                    F.element_at(F.array(F.lit("com"), F.lit("net"), F.lit("org")), byte(9) % 3 + 1))
    numbers = F.concat(F.substring(norm, 1, 1), F.substring(_digits(hexed), F.lit(2), F.length(norm) - 1))
    return (F.when(kind == "email", F.concat(local, host))
            .when(kind == "ip", F.concat_ws(".", byte(0) % 223 + 1, byte(1), byte(2), byte(3)))
            .when(kind == "secret", F.substring(F.repeat(hexed, (F.length(norm) / 128).cast("int") + 1), F.lit(1), F.length(norm)))
            .when(kind == "iban", F.concat(F.substring(norm, 1, 2), _refilled(F.substring(norm, 3, 64), _digits(hexed), _letters(hexed))))
            .when(kind == "card", _checked(numbers))
            .when(kind == "phone", F.substring(_digits(hexed), F.lit(1), F.length(norm)))
            .otherwise(name))


def _applied(kind: Column, value: Column, body: Column) -> Column:
    """The replacement in the format of the value that it stands for."""
    # Digits and letters of the body fill the places of the value's own; a country code stays.
    code = F.when(kind == "phone", F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-]|\d{10}$)", 0)).otherwise("")
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    nth = lambda i: F.length(F.regexp_replace(F.substring(rest, F.lit(1), i + 1), r"[^0-9A-Za-z]", ""))
    spaced = F.concat(code, F.array_join(F.transform(F.split(rest, ""), lambda c, i: F.when(
        c.rlike("^[0-9A-Za-z]$"), F.substring(body, (nth(i) - 1) % F.length(body) + 1, F.lit(1))).otherwise(c)), ""))
    shouted = (value == F.upper(value)) & (value != F.lower(value)) & (F.length(value) > 1)
    return (F.when(kind.isin("phone", "card", "iban"), F.upper(spaced))
            .when(kind == "ip", body)
            .when(shouted, F.upper(body))
            .when(kind.isin("email", "secret"), body).otherwise(F.initcap(body)))


def _mentions(docs: DataFrame) -> DataFrame:
    """Every value found, by document and place, with its kind and its normal form."""
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                      F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)).alias("found"), "text")
    cut = cut.filter(F.size("found") > 0).withColumn("gaps", F.split("text", PATTERN, -1))
    female = F.col("before").rlike(r"(?:" + "|".join(FEMALE_TITLES) + r")\.? $")
    given = (F.col("before") != " ") & (F.col("after") == " ") & F.col("followed")
    other = F.col("before").rlike(r"(?:" + "|".join(OTHER_TITLES) + r")\.? $")
    name = F.when(given & female, "given_f").when(given & other, "given_x").when(given, "given_m").otherwise("surname")
    kind = reduce(lambda found, k: found.when(_is(k, F.col("value")), k), list(PATTERNS)[1:-1],
                  F.when(_is("email", F.col("value")), "email")).otherwise(name)
    last = F.size("found") - 1
    each = (cut.select("doc_id", "text_hash", "gaps", last.alias("last"), F.posexplode("found").alias("place", "value"))
            .select("doc_id", "text_hash", "place", "value", (F.col("place") < F.col("last")).alias("followed"),
                    F.right(F.get("gaps", F.col("place")), F.lit(12)).alias("before"), F.get("gaps", F.col("place") + 1).alias("after")))
    each = each.withColumn("kind", kind)
    digits = F.regexp_replace("value", r"\D", "")
    norm = (F.when(F.col("kind") == "phone", F.right(digits, F.lit(10))).when(F.col("kind") == "card", digits)
            .when(F.col("kind") == "iban", F.regexp_replace("value", " ", "")).otherwise(F.lower("value")))
    each = each.select("doc_id", "text_hash", "place", "value", "kind", norm.alias("norm"))
    # A name that stands as a first name once is one in the whole text.
    same = Window.partitionBy("doc_id", "text_hash", "norm")
    return each.withColumn("kind", F.when(_is_name(F.col("kind")), F.min(F.when(_is_name(F.col("kind")), F.col("kind"))).over(same)).otherwise(F.col("kind")))


def _renamed(text: Column, names: Column) -> Column:
    """The text with every further mention of known names replaced; ``names`` holds ``norm`` and ``body``."""
    def new(word: Column) -> Column:
        body = F.get(F.filter(names, lambda n: n["norm"] == F.lower(word)), F.lit(0))["body"]
        return F.coalesce(_applied(F.lit("surname"), word, body), word)
    words = F.transform(F.regexp_extract_all(text, F.lit(_NAME_WORD), F.lit(0)), new)
    return F.array_join(F.zip_with(F.split(text, _NAME_WORD, -1), words, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit("")))), "")


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """A distinct replacement for each distinct value.

    ``values`` has ``kind`` and ``norm``.  Returns ``kind, norm, body``.  No two values of a
    kind share a body and no body is itself a value of that kind: colliding ones are drawn
    again until none is left.
    """
    drawn = saved(values.select("kind", "norm").distinct().withColumn("attempt", F.lit(0)), "values")
    real = drawn.select("kind", F.col("norm").alias("body"), F.lit(True).alias("real"))
    while True:
        same = Window.partitionBy("kind", "body").orderBy("attempt", "norm")
        drawn = saved(drawn.withColumn("body", _body(key, F.col("kind"), F.col("norm"), F.col("attempt")))
                      .withColumn("nth", F.row_number().over(same)).join(real, ["kind", "body"], "left")
                      .select("kind", "norm", "attempt", "body", ((F.col("nth") > 1) | F.col("real").isNotNull()).alias("clash")), "surrogates")
        if drawn.filter("clash").isEmpty():
            return drawn.select("kind", "norm", "body")
        drawn = drawn.select("kind", "norm", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with e-mail and IP addresses, phone, card and account numbers, secrets and names replaced.

    Reads ``doc_id`` and ``text``; all columns are kept and only ``text`` changes.  Names
    are found behind a form of address, and then wherever else they stand capitalised in the
    same text; their replacements keep the gender of the address and the script.
    NULL and empty texts stay as they are, and repeated rows change alike.  ``key`` decides
    the replacements; whoever lacks it cannot tell which value a replacement stands for.
    """
    maybe = _may_hold(F.col("text"))
    mentions = saved(_mentions(docs.filter(maybe)), "mentions")
    bodies = surrogates(mentions, key)
    new = (mentions.join(bodies, ["kind", "norm"])
           .select("doc_id", "text_hash", F.struct("place", _applied(F.col("kind"), F.col("value"), F.col("body")).alias("new")).alias("new"),
                   F.when(_is_name(F.col("kind")) & (F.length("norm") > 1), F.struct("norm", "body")).alias("name"))
           .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
           .agg(F.transform(F.sort_array(F.collect_set("new")), lambda m: m["new"]).alias("_new"),
                F.collect_set("name").alias("_names")))
    some = docs.filter(maybe)
    joined = some.join(new, some["doc_id"].eqNullSafe(new["_id"]) & (F.xxhash64(some["text"]) == new["_hash"]), "left")
    gaps = F.split("text", PATTERN, -1)
    gaps = F.when(F.size("_names") > 0, F.transform(gaps, lambda gap: _renamed(gap, F.col("_names")))).otherwise(gaps)
    text = F.array_join(F.zip_with(gaps, "_new", lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    changed = joined.withColumn("text", F.when(F.col("_new").isNull(), F.col("text")).otherwise(text)).select(*docs.columns)
    return docs.filter(~maybe).unionByName(changed)


def documents_without_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return replace_personal_data(docs.select("doc_id", "text"), key="documents")
