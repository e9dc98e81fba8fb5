"""Column functions for parsing numbers and matching words and codes in strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_numeric_field(text: str, position: int, missing_sentinel: int) -> Column:
    """Parse the field at the 1-based `position` of a comma-separated string as a number.

    Returns null if the field is absent, is not an optionally signed integer, or equals
    `missing_sentinel`.
    """
    field_end = r"(?:,|\z)"
    pattern = rf"^(?:[^,]*+,){{{position - 1}}}(?!\+?0*{missing_sentinel}{field_end})[+-]?\d++{field_end}"
    field_value = f"substring_index(substring_index({text}, ',', {position}), ',', -1)"
    return expr(f"if({text} RLIKE r'{pattern}', double({field_value}), NULL)")


def parse_decimal(text: str) -> Column:
    """Parse a number with optional sign, decimal point and surrounding spaces; null if invalid."""
    pattern = r"^ *[+-]?(\d+\.?\d*|\.\d+) *\z"
    return expr(f"if({text} RLIKE r'{pattern}', double({text}), NULL)")


def has_word(text: str, *words: str) -> Column:
    """Return 1 if any of `words` occurs as a whole word (ASCII `\\w` boundaries), else 0."""
    return _match_flag(text, words, rf"(?<!\w)({'|'.join(words)})(?!\w)")


def has_code_ending(text: str, code: str) -> Column:
    """Return 1 if `code` ends a word and does not directly follow an uppercase letter, else 0."""
    return _match_flag(text, [code], rf"{code}(?<![A-Z]{code})(?!\w)")


def _match_flag(text: str, substrings: Sequence[str], pattern: str) -> Column:
    # Prefilter with `contains`: it is much faster than a regex, and most rows have no match.
    minimal_substrings = [
        s
        for s in substrings
        if not any(other != s and other in s for other in substrings)
    ]
    prefilter = " OR ".join(
        f"contains({text}, '{substring}')" for substring in minimal_substrings
    )
    return expr(f"if(({prefilter}) AND {text} RLIKE r'{pattern}', 1, 0)")
