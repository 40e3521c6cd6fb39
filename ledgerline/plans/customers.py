"""Customer views across the CRM and ERP feeds.

ERP rows are keyed by their cleansed ``cid``, which should equal the CRM
``cst_key``.  Each ERP feed is first reduced to one row per ``cid`` (a partial
aggregate), so joining it to customers moves one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import NOT_AVAILABLE
from ledgerline.operators import latest_per_key
from ledgerline.plans.silver import CUSTOMER_TIEBREAK, cleanse_customer_columns


def _demographics_per_key(demographics: DataFrame) -> DataFrame:
    gender = F.when(F.col("gen").isin("Female", "Male"), F.col("gen"))
    return (demographics.filter(F.col("cid").isNotNull()).groupBy("cid")
            .agg(F.max("bdate").alias("birth_date"),
                 F.count_distinct(gender).alias("_ll_genders"),
                 F.max(gender).alias("_ll_gender"))
            .select("cid", "birth_date",
                    F.when(F.col("_ll_genders") == 1, F.col("_ll_gender"))
                    .otherwise(F.lit(NOT_AVAILABLE)).alias("erp_gender")))


def _locations_per_key(locations: DataFrame) -> DataFrame:
    named = F.when(F.col("cntry") != F.lit(NOT_AVAILABLE), F.col("cntry"))
    return (locations.filter(F.col("cid").isNotNull()).groupBy("cid")
            .agg(F.coalesce(F.min(named), F.lit(NOT_AVAILABLE)).alias("country")))


def customer_profile(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per silver customer with ERP birth date, ERP gender and country.

    * ``birth_date``: the latest non-NULL birth date of matching demographic rows.
    * ``erp_gender``: 'Female' or 'Male' when matching rows name exactly one of
      them, else 'n/a'.
    * ``gender``: the CRM gender, or the ERP one when the CRM says 'n/a'.
    * ``country``: the smallest matching country that is not 'n/a', else 'n/a'.
    """
    demo = _demographics_per_key(demographics)
    loc = _locations_per_key(locations)
    joined = (customers.join(demo, customers["cst_key"] == demo["cid"], "left").drop("cid")
              .join(loc, customers["cst_key"] == loc["cid"], "left").drop("cid"))
    erp_gender = F.coalesce(F.col("erp_gender"), F.lit(NOT_AVAILABLE))
    return joined.select(
        "cst_id", "cst_key",
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") == F.lit(NOT_AVAILABLE), erp_gender).otherwise(F.col("cst_gndr")).alias("gender"),
        erp_gender.alias("erp_gender"),
        "birth_date",
        F.coalesce(F.col("country"), F.lit(NOT_AVAILABLE)).alias("country"),
        F.col("cst_create_date").alias("create_date"),
    )


def customer_versions(raw: DataFrame) -> DataFrame:
    """Version history of each customer from its repeated records.

    Records with a NULL id or create date are dropped.  Records of one id on
    the same date collapse to the one the newest-record rule would keep; the
    rest are cleansed and numbered by date, each valid until the day before
    the next one (inclusive dates; the newest is open and current).
    """
    dated = raw.filter(F.col("cst_create_date").isNotNull())
    one_per_day = latest_per_key(dated, ["cst_id", "cst_create_date"], [], CUSTOMER_TIEBREAK)
    cleansed = cleanse_customer_columns(one_per_day)
    w = Window.partitionBy("cst_id").orderBy("cst_create_date")
    following = F.lead("cst_create_date").over(w)
    return cleansed.select(
        "cst_id",
        F.row_number().over(w).cast("int").alias("version"),
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def crm_erp_key_match(customers: DataFrame, erp: dict[str, DataFrame]) -> DataFrame:
    """How well each cleansed ERP feed's ``cid`` matches CRM ``cst_key``.

    ``erp`` maps a source label to its silver table.  Matching is exact.
    """
    keys = customers.select(F.col("cst_key").alias("_ll_key")).filter(F.col("_ll_key").isNotNull()).distinct()
    parts = []
    for source, df in erp.items():
        ids = df.select(F.col("cid").alias("_ll_cid"))
        per_cid = ids.groupBy("_ll_cid").agg(F.count(F.lit(1)).alias("_ll_rows"))
        matched = per_cid.join(keys, per_cid["_ll_cid"] == keys["_ll_key"], "left")
        erp_side = matched.agg(
            F.coalesce(F.sum("_ll_rows"), F.lit(0)).cast("long").alias("erp_rows"),
            F.coalesce(F.sum(F.when(F.col("_ll_key").isNotNull(), F.col("_ll_rows"))), F.lit(0))
            .cast("long").alias("matched_rows"))
        cids = ids.filter(F.col("_ll_cid").isNotNull()).distinct()
        lonely = (customers.join(cids, customers["cst_key"] == cids["_ll_cid"], "left_anti")
                  .agg(F.count(F.lit(1))).scalar())
        parts.append(erp_side.select(F.lit(source).alias("source"), "erp_rows", "matched_rows",
                                     (F.col("erp_rows") - F.col("matched_rows")).alias("unmatched_rows"),
                                     lonely.cast("long").alias("customers_without_match")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _name_key(c: Column) -> Column:
    # Lower case letters only: spaces, punctuation and case differences vanish.
    return F.regexp_replace(F.lower(F.trim(c)), r"[^\p{L}]", "")


def near_duplicate_customers(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers under different ids that are probably the same person.

    Each customer with an ERP birth date gets one match key per rule below.  Names are
    compared by their letters alone, so case, spaces and punctuation do not count.
    Everyone sharing a key is linked to the smallest id with it, so the output grows with
    the number of customers, never with the square of a group's size.

    Output: one row per linked customer with the id it probably duplicates, the strongest
    rule that links it, its own birth date and the number of customers sharing the key.
    Customers without a birth date are linked to nobody; those lacking a name only by the
    first rule.
    """
    births = (demographics.filter(F.col("cid").isNotNull() & F.col("bdate").isNotNull())
              .groupBy("cid").agg(F.max("bdate").alias("birth_date")))
    first, last = (F.coalesce(_name_key(F.col(c)), F.lit("")) for c in ("cst_firstname", "cst_lastname"))
    people = (customers.filter(F.col("cst_id").isNotNull())
              .join(births, customers["cst_key"] == births["cid"], "inner")
              .select("cst_id", "birth_date", first.alias("first"), last.alias("last")))
    born, year, month, day = F.col("birth_date"), F.year("birth_date"), F.month("birth_date"), F.day("birth_date")
    sound = {c: F.soundex(c) for c in ("first", "last")}
    # A Soundex code without its letter is alike for Catherine and Katherine.
    digits = {c: F.substring(sound[c], 2, 3) for c in sound}
    rules = [  # strongest first
        ("same_name_and_birth_date", ["first", "last", born]),
        ("swapped_names_and_birth_date", [F.least("first", "last"), F.greatest("first", "last"), born]),
        ("similar_name_and_birth_date", [sound["first"], sound["last"], born]),
        ("other_initial_and_birth_date", [digits["first"], "last", born]),
        ("other_initial_and_birth_date", ["first", digits["last"], born]),
        ("same_name_and_swapped_day_and_month", ["first", "last", year, F.least(month, day), F.greatest(month, day)]),
        ("same_name_and_other_day", ["first", "last", year, month]),
        ("same_name_and_other_month", ["first", "last", year, day]),
        ("same_name_and_other_year", ["first", "last", month, day]),
    ]
    keys = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(rule).alias("rule"),
                              F.concat_ws("|", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in parts]).alias("key"))
                     for i, (rule, parts) in enumerate(rules)])
    named = (F.length("first") > 0) & (F.length("last") > 0)
    keyed = (people.filter((F.length("first") > 0) | (F.length("last") > 0))
             .select("cst_id", "birth_date", F.inline(F.when(named, keys).otherwise(F.slice(keys, 1, 1)))))
    groups = (keyed.groupBy("rank", "key")
              .agg(F.min("cst_id").alias("duplicate_of"), F.count(F.lit(1)).cast("long").alias("group_size"))
              .filter(F.col("group_size") > 1))
    best = (keyed.join(groups, ["rank", "key"]).filter(F.col("cst_id") != F.col("duplicate_of"))
            .groupBy("cst_id").agg(F.min(F.struct("rank", "duplicate_of", "rule", "birth_date", "group_size")).alias("link")))
    return best.select("cst_id", "link.duplicate_of", "link.rule", "link.birth_date", "link.group_size")
