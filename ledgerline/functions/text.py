"""Text cleansing rules: trimming, code decoding and key normalisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to any code that is missing or unknown.
NOT_AVAILABLE = "n/a"

# One-letter codes of the CRM feeds and their labels.
MARITAL_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Spellings of gender in the ERP feed, grouped by the label they mean.
GENDER_SYNONYMS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}

# Country codes of the ERP location feed and the names they stand for.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs, CR and inner spaces stay."""
    return F.trim(_col(c))


def _code(c: Column | str) -> Column:
    return F.upper(F.trim(_col(c)))


def decode_code(c: Column | str, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Decode a code compared after trimming spaces and upper-casing; others give ``default``."""
    code = _code(c)
    out = None
    for key, label in mapping.items():
        out = (F.when(code == F.lit(key), F.lit(label)) if out is None
               else out.when(code == F.lit(key), F.lit(label)))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_synonym(c: Column | str, groups: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE) -> Column:
    """Map each group of spellings (trimmed, upper-cased) to its label; the rest to ``default``."""
    code = _code(c)
    out = None
    for label, spellings in groups.items():
        cond = code.isin([s.upper() for s in spellings])
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_country(c: Column | str, aliases: Mapping[str, str] = COUNTRY_ALIASES,
                      default: str = NOT_AVAILABLE) -> Column:
    """Map country codes to names; blank or NULL gives ``default``; other values pass through trimmed."""
    trimmed = trim_spaces(c)
    code = F.upper(trimmed)
    out = None
    for key, name in aliases.items():
        cond = code == F.lit(key.upper())
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    blank = trimmed.isNull() | (trimmed == F.lit(""))
    out = F.when(blank, F.lit(default)) if out is None else out.when(blank, F.lit(default))
    return out.otherwise(trimmed)


def split_category_id(c: Column | str, width: int = 5, separator: str = "-", joiner: str = "_") -> Column:
    """The first ``width`` characters of a composite key with separators replaced."""
    return F.replace(F.substring(_col(c), 1, width), F.lit(separator), F.lit(joiner))


def split_product_number(c: Column | str, start: int = 7) -> Column:
    """The composite key from character ``start`` on; empty when the key is shorter."""
    return F.substr(_col(c), F.lit(start))


def strip_prefix(c: Column | str, prefix: str = "NA", width: int = 3) -> Column:
    """Drop the first ``width`` characters of ids starting with ``prefix`` in any case.

    The test looks at ``len(prefix)`` characters but removes ``width`` of them,
    so ``'NAS123'`` becomes ``'123'`` and ``'NA123'`` becomes ``'23'``.
    """
    col = _col(c)
    starts = F.upper(F.substring(col, 1, len(prefix))) == F.lit(prefix.upper())
    return F.when(starts, F.substr(col, F.lit(width + 1))).otherwise(col)


def strip_separators(c: Column | str, chars: str = "-") -> Column:
    """Remove every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")
