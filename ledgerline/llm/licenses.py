"""Licence notices in documents, found by diagonal voting over word pairs.

Every pair of neighbouring words of a document is joined to the places where licence
templates hold that pair.  Pairs of one occurrence lie on one diagonal (document
position minus template position).  A diagonal with all pairs of its template is an
exact occurrence; neighbouring diagonals together show a notice with inserted or
missing words.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Letters and digits of ASCII, and everything beyond ASCII, make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (label, phrase) that name a licence wherever they stand.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: (label, short notice by the licence's name); a changed word may name another licence or
#: version, so these count only word for word.
NAMES = (
    ("apache-2.0", "apache license version 2 0"),
    ("apache-2.0", "apache license v2 0"),
    ("apache-2.0", "apache license 2 0"),
    ("apache-2.0", "apache 2 0 license"),
    ("apache-2.0", "license identifier apache 2 0"),
    ("bsd", "under the bsd license"),
    ("bsd", "under a bsd license"),
    ("bsd", "of the bsd license"),
    ("bsd", "bsd style license"),
    ("bsd", "2 clause bsd"),
    ("bsd", "3 clause bsd"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("cc-by-nc-4.0", "cc by nc 4 0"),
    ("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0"),
    ("cc-by-nc-4.0", "creative commons attribution non commercial 4 0"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("gpl-3.0", "gnu general public license v3"),
    ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3.0", "gnu gpl v3"),
    ("gpl-3.0", "gnu gpl version 3"),
    ("gpl-3.0", "license identifier gpl 3 0"),
    ("mit", "under the mit license"),
    ("mit", "under an mit license"),
    ("mit", "under mit license"),
    ("mit", "of the mit license"),
    ("mit", "mit licensed"),
    ("mit", "license identifier mit"),
    ("mpl-2.0", "mozilla public license version 2 0"),
    ("mpl-2.0", "mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license 2 0"),
    ("mpl-2.0", "license identifier mpl 2 0"),
)
#: (label, opening words of the full text or of the usual long notice); they may stand with small changes.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-nc-4.0", "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions "
                     "of this creative commons attribution noncommercial 4 0 international public license"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
)
#: Templates are broadcast; this bounds their characters.
MAX_TEMPLATE_CHARS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) words of a text, in order; a NULL text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _pairs(words: Column) -> Column:
    """Each word with the next one; the last word stands with NULL."""
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))


def _templates(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates hold over {MAX_TEMPLATE_CHARS} characters; scan with them in parts")
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"))
                     for i, (label, text) in enumerate(templates)])
    words = (spark.range(1).select(F.inline(rows)).withColumn("words", words_of(F.col("text")))
             .withColumn("pairs_in_all", F.size("words") - 1))
    return (words.select("template", "label", "pairs_in_all", F.posexplode(_pairs(F.col("words"))).alias("place", "pair"))
            .filter("pair.next IS NOT NULL")
            .select("template", "label", "pairs_in_all", "place", F.col("pair.word").alias("t_word"),
                    F.col("pair.next").alias("t_next"), F.xxhash64("pair.word", "pair.next").alias("t_hash")))


def find_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, coverage: float = 0.8, drift: int = 3,
                  names: Sequence[tuple[str, str]] = NAMES) -> DataFrame:
    """Licence phrases and notices of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id, n_words, spans``, the spans sorted by start as ``start, stop, label,
    phrase, coverage`` (word positions from 0, ``stop`` exclusive).  Phrases count only
    as exact runs of words, each place by itself, and so do ``names``, the short notices.
    Other notices need ``coverage`` of their word pairs in order, over diagonals at most
    ``drift`` words apart.  A name within a longer notice has a span of its own.  NULL and
    empty texts have no words and no spans; repeated rows and ids are scanned one by one.
    Phrases, names and notices have two words or more.
    """
    templates = [*phrases, *names, *notices]
    table = _templates(docs.sparkSession, templates)
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    pairs = words.select("row", "doc_id", F.size("words").alias("n_words"),
                         F.posexplode_outer(_pairs(F.col("words"))).alias("at", "pair"))
    pairs = pairs.select("row", "doc_id", "n_words", "at", F.col("pair.word").alias("word"),
                         F.col("pair.next").alias("next"), F.xxhash64("pair.word", "pair.next").alias("hash"))
    # The first word's row stays without a match, so that every document keeps a row.
    votes = (pairs.join(F.broadcast(table), (F.col("hash") == F.col("t_hash")) & (F.col("word") == F.col("t_word"))
                        & (F.col("next") == F.col("t_next")), "left")
             .filter("template IS NOT NULL OR coalesce(at, 0) = 0")
             .groupBy("row", "doc_id", "n_words", "template", "label", "pairs_in_all",
                      (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")))
    phrase, exact = F.col("template") < len(phrases), F.col("template") < len(phrases) + len(names)
    # Diagonals of a long notice that lie near each other form one span; those of exact runs stay apart.
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    span = (votes.filter(F.col("template").isNull() | ~exact | (F.col("votes") == F.col("pairs_in_all")))
            .withColumn("opens", F.when(exact | gap.isNull() | (gap > drift), 1).otherwise(0))
            .withColumn("span", F.sum("opens").over(by_diagonal))
            .groupBy("row", "doc_id", "n_words", "template", "label", "pairs_in_all", "span")
            .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("pairs_in_all"))
    verified = (share >= coverage) & (F.col("last") - F.col("first") + 1 <= F.col("pairs_in_all") + 2 * drift)
    found = F.when(verified, F.struct(
        F.col("first").cast("long").alias("start"), (F.col("last") + 2).cast("long").alias("stop"), "label",
        phrase.alias("phrase"), share.alias("coverage")))
    return (span.groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_list(found)).alias("spans"))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "spans"))


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, with the number and range of exact phrase places."""
    found = find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))
