"""Column expressions for parsing numeric strings and for exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    floor,
    lit,
    transform,
    when,
)

WHITE_SPACE = " \t\r\n"

# All quantifiers are possessive, so matching takes linear time and constant stack space for input of any length.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NON_FINITE_PATTERN = r"(?i:nan|[+-]?inf(?:inity)?)"

MILLION = 1_000_000


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line endings."""
    return btrim(text, lit(WHITE_SPACE))


def text_to_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double. Any other string becomes null.

    A plain cast is too permissive: it also accepts ``1d`` and ``0x1p3``.
    """
    return when(
        is_full_match(
            text,
            f"{WHITESPACE_PATTERN}(?:{DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}){WHITESPACE_PATTERN}",
        ),
        text.cast("double"),
    )


def texts_to_doubles(texts: Column) -> Column:
    """Apply ``text_to_double`` to an array, with a single-cast fast path if it has only numeric literal characters."""
    has_only_numeric_chars = is_full_match(concat_ws("", texts), "[0123456789.eE+-]*+")
    return when(has_only_numeric_chars, texts.try_cast("array<double>")).otherwise(
        transform(texts, text_to_double)
    )


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinity. Spark orders NaN above infinity, so one comparison covers both."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def to_millionths(score: Column) -> Column:
    """Round a score to integer millionths, so that ties and thresholds compare exactly."""
    return floor(score * MILLION + 0.5)
