"""Reusable table operators (``DataFrame -> DataFrame``)."""

from ledgerline.operators.broadcast import bounded_broadcast
from ledgerline.operators.conform import audit_stamp, conform_to_schema, date_literal, timestamp_literal
from ledgerline.operators.dedup import distinct_rows, keyed_or_latest, latest_per_key
from ledgerline.operators.keys import canonical_id, dense_index, lookup_key, surrogate_keys, surrogate_keys_by_group
from ledgerline.operators.quality import (
    count_rule_failures,
    duplicate_report,
    foreign_key_violations,
    missing_value_profile,
    primary_key_violations,
    surplus_keys,
)
from ledgerline.operators.versions import lookup_version_key, validity_intervals, version_segments

__all__ = [
    "audit_stamp",
    "bounded_broadcast",
    "canonical_id",
    "conform_to_schema",
    "count_rule_failures",
    "date_literal",
    "dense_index",
    "distinct_rows",
    "duplicate_report",
    "foreign_key_violations",
    "keyed_or_latest",
    "latest_per_key",
    "lookup_key",
    "lookup_version_key",
    "missing_value_profile",
    "primary_key_violations",
    "surplus_keys",
    "surrogate_keys",
    "surrogate_keys_by_group",
    "timestamp_literal",
    "validity_intervals",
    "version_segments",
]
