"""Sale date text parsing.

Sale dates arrive as month/day/year text. The default rule accepts a one- or two-digit month,
a one- or two-digit day and a four-digit year, with nothing else in the text, and requires a
real calendar date. The stricter rule, kept for comparison with older loads, also demands a
two-digit day, so '3/4/2021' parses only under the default rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an acceptable date text under each rule.
DEFAULT_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
TWO_DIGIT_DAY_SHAPE = r"^[0-9]{1,2}/[0-9]{2}/[0-9]{4}$"


def _parse(text: Column, shape: str) -> Column:
    # The shape check rejects spaces, two-digit years and other layouts; try_to_date then
    # rejects impossible dates such as 2/30/2021 (the parser resolves strictly).
    return F.when(text.rlike(shape), F.try_to_date(text, "M/d/yyyy"))


def parse_sale_date(text: Column | str) -> Column:
    """Date of a month/day/year text with a one- or two-digit day; NULL when it does not parse."""
    return _parse(F.col(text) if isinstance(text, str) else text, DEFAULT_DATE_SHAPE)


def parse_sale_date_two_digit_day(text: Column | str) -> Column:
    """As parse_sale_date, but the day must have exactly two digits."""
    return _parse(F.col(text) if isinstance(text, str) else text, TWO_DIGIT_DAY_SHAPE)
