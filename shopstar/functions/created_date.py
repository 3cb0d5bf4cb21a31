"""Calendar dates from a post's free-text creation label.

The site shows when a post was made as free text, relative to the moment
the page was captured.  Recognised shapes (matched in this order):

* ``Just now`` / ``5m`` / ``5h`` / ``3d`` / ``2w`` -- that long before capture
* ``Yesterday at 09:12``                          -- the day before capture
* ``3 March 2024``                                -- an explicit date
* ``3 March at 10:15``                            -- the capture year, or the year
  before when that date would lie after the capture
* ``17 มิถุนายน 2565``                              -- Thai month name; years above
  2400 are Buddhist-era and lose 543

Anything else (including ``''``) gives a null date.  All parsing is done
with built-in expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
ENGLISH_MONTHS = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]
# Thai month names, January (มกราคม) first.
THAI_MONTHS = ["มกราคม", "กุมภาพันธ์", "มีนาคม", "เมษายน", "พฤษภาคม", "มิถุนายน", "กรกฎาคม",
               "สิงหาคม", "กันยายน", "ตุลาคม", "พฤศจิกายน", "ธันวาคม"]
# Difference between Buddhist-era and common-era years.
BUDDHIST_ERA_OFFSET = 543

_MONTH_ALTERNATION = "|".join(ENGLISH_MONTHS + THAI_MONTHS)
_RELATIVE = r"^\s*(\d+)\s*(m|min|mins|h|hr|hrs|d|w)\s*$"
_YESTERDAY = r"^\s*Yesterday(?: at \d{1,2}:\d{2})?\s*$"
_FULL = rf"^\s*(\d{{1,2}})\s+({_MONTH_ALTERNATION})\s*,?\s+(\d{{4}})(?:\s+at\s+\d{{1,2}}:\d{{2}})?\s*$"
_DAY_MONTH = rf"^\s*(\d{{1,2}})\s+({_MONTH_ALTERNATION})(?:\s+at\s+\d{{1,2}}:\d{{2}})?\s*$"


def _month_number(name: Column) -> Column:
    pairs = []
    for i, (en, th) in enumerate(zip(ENGLISH_MONTHS, THAI_MONTHS), start=1):
        pairs += [F.lit(en), F.lit(i), F.lit(th), F.lit(i)]
    return F.element_at(F.create_map(*pairs), name)


def _safe_date(y: Column, m: Column, d: Column) -> Column:
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def created_kind(text: Column) -> Column:
    """Which label shape ``text`` has: relative, yesterday, full_date, day_month or unknown."""
    t = F.coalesce(text, F.lit(""))
    return (
        F.when(F.lower(t).rlike(r"^\s*just now\s*$") | t.rlike(_RELATIVE), F.lit("relative"))
        .when(t.rlike(_YESTERDAY), F.lit("yesterday"))
        .when(t.rlike(_FULL), F.lit("full_date"))
        .when(t.rlike(_DAY_MONTH), F.lit("day_month"))
        .otherwise(F.lit("unknown"))
    )


def created_date(text: Column, captured_utc: Column) -> Column:
    """Date of creation for label ``text`` captured at UTC wall-clock ``captured_utc``.

    ``captured_utc`` is a ``timestamp_ntz`` holding the capture time in UTC.
    """
    t = F.coalesce(text, F.lit(""))
    kind = created_kind(t)
    cap_day = F.to_date(captured_utc)

    amount = F.regexp_extract(t, _RELATIVE, 1).cast("int")
    unit = F.regexp_extract(t, _RELATIVE, 2)
    minutes = (
        F.when(unit.isin("m", "min", "mins"), amount)
        .when(unit.isin("h", "hr", "hrs"), amount * 60)
        .when(unit == "d", amount * 60 * 24)
        .when(unit == "w", amount * 60 * 24 * 7)
    )
    relative = F.when(
        F.lower(t).rlike(r"^\s*just now\s*$"), cap_day
    ).otherwise(
        F.to_date(captured_utc - F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int")))
    )

    full_year = F.regexp_extract(t, _FULL, 3).cast("int")
    full_year = F.when(full_year > 2400, full_year - BUDDHIST_ERA_OFFSET).otherwise(full_year)
    full = _safe_date(full_year, _month_number(F.regexp_extract(t, _FULL, 2)),
                      F.regexp_extract(t, _FULL, 1).cast("int"))

    dm_month = _month_number(F.regexp_extract(t, _DAY_MONTH, 2))
    dm_day = F.regexp_extract(t, _DAY_MONTH, 1).cast("int")
    this_year = _safe_date(F.year(cap_day), dm_month, dm_day)
    last_year = _safe_date(F.year(cap_day) - 1, dm_month, dm_day)
    day_month = F.when(this_year > cap_day, last_year).otherwise(F.coalesce(this_year, last_year))

    return (
        F.when(kind == "relative", relative)
        .when(kind == "yesterday", F.date_sub(cap_day, 1))
        .when(kind == "full_date", full)
        .when(kind == "day_month", day_month)
    )
