"""Column expressions shared by every operator: text cleaning, number parsing, labels."""

from debtscope.functions.text import WHITESPACE, normalise_code, strip_text
from debtscope.functions.numbers import NUMBER_PATTERN, is_number, parse_number
from debtscope.functions.labels import dollar_label

__all__ = [
    "WHITESPACE",
    "NUMBER_PATTERN",
    "strip_text",
    "normalise_code",
    "is_number",
    "parse_number",
    "dollar_label",
]
