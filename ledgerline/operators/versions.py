"""Version histories: validity intervals and point-in-time version lookup.

A product number can have several versions, each valid over a date interval.
A sale must resolve to exactly one version, so joining on the product number
alone would multiply facts.  Instead the versions of each product number are
turned into disjoint date segments, each naming the version a sale on that
date resolves to.  The fact table then joins the segments with an equi-join on
(product number, year bucket) plus a range test; because segments are
disjoint, every fact meets at most one segment and no per-fact deduplication
(and no extra shuffle of the facts) is needed.  If every product number has
few segments and all fit a broadcast, one bucket holds all years.  Otherwise
bucketing by year also spreads a very popular product over several join keys,
and adaptive execution can split what remains skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.broadcast import NARROW_BROADCAST_ROWS, bounded_broadcast
from ledgerline.session import checkpoint_dir


def validity_intervals(df: DataFrame, key: str, start: str, tiebreak: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Add ``valid_from``/``valid_to`` dates rebuilt from the next version's start.

    Rows are grouped by ``key`` and ordered by ``start`` then ``tiebreak``.
    ``valid_from`` is the date part of ``start``; ``valid_to`` is the day before
    the date of the next row's start, NULL for the last row.  Two versions
    starting the same day give the earlier one an empty interval
    (``valid_to = valid_from - 1``).  Any source end date is ignored.
    """
    w = Window.partitionBy(key).orderBy(F.col(start).asc(), F.col(tiebreak).asc())
    return df.select(
        "*",
        F.col(start).cast("date").alias(valid_from),
        F.date_sub(F.lead(start).over(w).cast("date"), 1).alias(valid_to),
    )


_SEG_FROM = "_ll_seg_from"
_SEG_TO = "_ll_seg_to"
_BUCKET = "_ll_bucket"
_NULL_DATE_BUCKET = -1
# Most segments of one product number that a fact is compared with one by one.
_FEW_SEGMENTS = 16


def version_segments(dim: DataFrame, number: str, key: str, valid_from: str, valid_to: str) -> DataFrame:
    """Disjoint date segments per product number with the version each resolves to.

    Rules for a date ``d`` and one product number:

    * the versions whose ``valid_from <= d <= valid_to`` (NULL ``valid_to`` is
      open) qualify, and the smallest ``key`` among them wins;
    * a date before every ``valid_from`` takes the earliest ``valid_from``
      (smallest key on a tie);
    * otherwise the date resolves to nothing.

    Output columns: ``number``, ``_ll_seg_from`` (NULL = unbounded below),
    ``_ll_seg_to`` (NULL = unbounded above), ``key``.
    """
    versions = dim.select(F.col(number).alias("n"), F.col(key).alias("k"),
                          F.col(valid_from).alias("f"), F.col(valid_to).alias("t")).filter(F.col("n").isNotNull())
    live = versions.filter(F.col("f").isNotNull() & (F.col("t").isNull() | (F.col("t") >= F.col("f"))))

    # Points where the set of covering versions can change.
    points = (live.select("n", F.col("f").alias("b"))
              .unionByName(live.filter(F.col("t").isNotNull()).select("n", F.date_add("t", 1).alias("b")))
              .distinct())

    # The smallest covering key at each point.  The pairing is restricted to
    # the same (product number, year), so its cost follows the versions alive
    # in one year, not the whole history of the product.
    last_point = points.groupBy("n").agg(F.max("b").alias("last_b"))
    spans = (live.join(last_point, "n")
             .select("n", "k", "f", "t",
                     F.explode(F.sequence(F.year("f"), F.year(F.coalesce("t", "last_b")))).alias("y")))
    winners = (points.withColumn("y", F.year("b"))
               .join(spans, ["n", "y"])
               .filter((F.col("f") <= F.col("b")) & (F.col("t").isNull() | (F.col("b") <= F.col("t"))))
               .groupBy("n", "b").agg(F.min("k").alias("k")))

    # Each point's segment runs to the day before the next point.
    nxt = Window.partitionBy("n").orderBy("b")
    segments = (points.join(winners, ["n", "b"], "left")
                .select("n", "k", F.col("b").alias("seg_from"),
                        F.date_sub(F.lead("b").over(nxt), 1).alias("seg_to"))
                .filter(F.col("k").isNotNull()))

    # Dates before every version take the earliest one.
    first = (versions.filter(F.col("f").isNotNull())
             .groupBy("n").agg(F.min(F.struct("f", "k")).alias("first"))
             .select("n", F.col("first.k").alias("k"), F.lit(None).cast("date").alias("seg_from"),
                     F.date_sub(F.col("first.f"), 1).alias("seg_to")))

    return (segments.unionByName(first)
            .select(F.col("n").alias(number), F.col("seg_from").alias(_SEG_FROM),
                    F.col("seg_to").alias(_SEG_TO), F.col("k").alias(key)))


def lookup_version_key(facts: DataFrame, dim: DataFrame, fact_number: str, fact_date: str,
                       number: str = "product_number", key: str = "product_key",
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       max_broadcast_rows: int = NARROW_BROADCAST_ROWS, how: str = "inner") -> DataFrame:
    """Replace ``fact_number`` by the key of the version valid on ``fact_date``.

    A fact matches when ``fact_number`` equals a dimension ``number`` exactly.
    Its version is the one whose interval holds the date (smallest key if
    several do); a NULL date takes the open version (NULL ``valid_to``,
    smallest key); a date before every version takes the earliest.  Facts
    with no such version, and unmatched or NULL numbers, are left out, or
    kept with a NULL key if ``how`` is ``left``.
    Never returns more rows than ``facts`` has.
    """
    # The segments are small (about one per version) and are read twice, so
    # they are materialised once in the shared checkpoint folder.
    checkpoint_dir(dim.sparkSession)
    segments = version_segments(dim, number, key, valid_from, valid_to).checkpoint(eager=True)
    year = F.year(F.coalesce(_SEG_FROM, _SEG_TO))
    bounds = (segments.groupBy(number).agg(F.min(year).alias("lo"), F.max(year).alias("hi"), F.count(F.lit(1)).alias("n"))
              .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                   F.coalesce(F.max("n"), F.lit(0)).alias("most")).first())
    columns = [key if c == fact_number else c for c in facts.columns]
    if bounds["lo"] is None:
        # No version has a start date: only undated facts can resolve (to an open version).
        lo, hi = 0, 0
    else:
        lo, hi = int(bounds["lo"]) - 1, int(bounds["hi"]) + 1

    d = F.col(fact_date)
    if int(bounds["most"]) <= _FEW_SEGMENTS and int(bounds["n"]) <= max_broadcast_rows:
        dated, bucket = segments.withColumn(_BUCKET, F.lit(0)), F.lit(0)
    else:
        # Every segment is listed under each year bucket it overlaps, clamped to
        # [lo, hi]; years outside that range only meet the unbounded segments.
        first_year = F.when(F.col(_SEG_FROM).isNull(), F.lit(lo)).otherwise(F.greatest(F.year(_SEG_FROM), F.lit(lo)))
        last_year = F.when(F.col(_SEG_TO).isNull(), F.lit(hi)).otherwise(F.least(F.year(_SEG_TO), F.lit(hi)))
        dated = segments.withColumn(_BUCKET, F.explode(F.sequence(first_year, last_year)))
        bucket = F.least(F.greatest(F.year(d), F.lit(lo)), F.lit(hi))
    # A NULL date takes the open version: one row per number in its own bucket.
    undated = (dim.filter(F.col(valid_to).isNull() & F.col(number).isNotNull())
               .groupBy(number).agg(F.min(key).alias(key))
               .select(number, F.lit(None).cast("date").alias(_SEG_FROM), F.lit(None).cast("date").alias(_SEG_TO),
                       key, F.lit(_NULL_DATE_BUCKET).alias(_BUCKET)))
    lookup = dated.unionByName(undated).withColumnRenamed(number, "_ll_number")
    # A lookup that is small enough is broadcast, and the facts are not shuffled for this join.
    lookup = bounded_broadcast(lookup, max_broadcast_rows)

    probe = facts.withColumn(_BUCKET, F.when(d.isNull(), F.lit(_NULL_DATE_BUCKET)).otherwise(bucket))
    inside = (d.isNull()
              | ((F.col(_SEG_FROM).isNull() | (F.col(_SEG_FROM) <= d))
                 & (F.col(_SEG_TO).isNull() | (d <= F.col(_SEG_TO)))))
    joined = probe.join(lookup, (probe[fact_number] == lookup["_ll_number"]) & (probe[_BUCKET] == lookup[_BUCKET]) & inside, how)
    return joined.select(*[lookup[key] if c == key else probe[c] for c in columns])
