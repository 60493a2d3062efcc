"""Column expressions shared by loads and reports; all are built-in Spark functions."""

from kibble.functions.dates import parse_sale_date, parse_sale_date_two_digit_day
from kibble.functions.numbers import decimal_mean, percent_change, sum_or_null
from kibble.functions.text import full_name

__all__ = [
    "decimal_mean",
    "full_name",
    "parse_sale_date",
    "parse_sale_date_two_digit_day",
    "percent_change",
    "sum_or_null",
]
