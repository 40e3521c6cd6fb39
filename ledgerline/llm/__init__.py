"""Operators that clean, deduplicate, scan and pack text for language-model training."""
