"""Month-day-year dates as printed on lineup pages."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Month names in calendar order; a month may also be written by its first
# three letters (or "Sept"), with or without a trailing dot.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]


def _month_lookup() -> Column:
    pairs = []
    for number, name in enumerate(MONTHS, start=1):
        for spelling in {name, name[:3]}:
            pairs += [F.lit(spelling), F.lit(number)]
    pairs += [F.lit("sept"), F.lit(9)]
    return F.create_map(*pairs)


def parse_month_day_year(text: Column) -> Column:
    """'January 5, 2023', 'Jan. 5, 2023' or 'Jan 5th, 2023' -> date; else null."""
    pattern = r"^\s*([A-Za-z]+)\.?\s+(\d{1,2})(?:st|nd|rd|th)?,?\s+(\d{4})\s*$"
    month = F.try_element_at(_month_lookup(), F.lower(F.regexp_extract(text, pattern, 1)))
    day = F.regexp_extract(text, pattern, 2)
    year = F.regexp_extract(text, pattern, 3)
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(pattern) & month.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))


def strip_parenthesised(text: Column) -> Column:
    """Remove the text from the first '(' to the last ')'."""
    return F.regexp_replace(text, r"(?s)\(.+\)", "")
