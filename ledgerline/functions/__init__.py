"""Column expressions for the cleansing rules.

Each function takes and returns ``Column`` objects made of Spark built-ins, so
the rules stay inside whole-stage code generation and can be shared between
batch jobs, streaming jobs and data-quality checks.
"""

from ledgerline.functions.amounts import derived_price, repaired_amount
from ledgerline.functions.dates import date_key, null_after, parse_yyyymmdd, valid_yyyymmdd, whole_years_between
from ledgerline.functions.text import (
    COUNTRY_ALIASES,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    NOT_AVAILABLE,
    decode_code,
    normalize_country,
    normalize_synonym,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_separators,
    trim_spaces,
)

__all__ = [
    "COUNTRY_ALIASES",
    "GENDER_CODES",
    "GENDER_SYNONYMS",
    "MARITAL_CODES",
    "NOT_AVAILABLE",
    "PRODUCT_LINE_CODES",
    "date_key",
    "decode_code",
    "derived_price",
    "normalize_country",
    "normalize_synonym",
    "null_after",
    "parse_yyyymmdd",
    "repaired_amount",
    "split_category_id",
    "split_product_number",
    "strip_prefix",
    "strip_separators",
    "trim_spaces",
    "valid_yyyymmdd",
    "whole_years_between",
]
