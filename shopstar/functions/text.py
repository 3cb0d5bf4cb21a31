"""Text predicates used by the post reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ignore_case(text: Column, needle: Column) -> Column:
    """``needle`` occurs in ``text`` once both are lower-cased (Unicode rules)."""
    return F.coalesce(F.contains(F.lower(text), F.lower(needle)), F.lit(False))


def normalize_handle(handle: Column) -> Column:
    """A customer handle without outer white space, lower-cased."""
    return F.lower(F.regexp_replace(handle, r"(?U)^\s+|\s+$", ""))
