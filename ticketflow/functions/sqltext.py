"""Helpers for writing Spark SQL expression text."""

from __future__ import annotations


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal, with backslashes and quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
