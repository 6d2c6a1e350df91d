"""Parse numbers and dates from raw strings. The parsers return null on malformed input.

Spark's casts accept values that are invalid in the sources (``NaN``, ``1d``, ``2024-1``) and reject
valid ones (``1.5`` or ``1e2`` as an integer), so input is validated with a regex. A regex is
several times slower than a cast, so each parser first tries a comparison-only fast path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"

# Element n is the smallest non-negative integer with n digits.
_MIN_VALUE_BY_LENGTH = (
    "array(NULL, 0, 10, 100, 1000, 10000, 100000, 1000000, 10000000, 100000000)"
)
_MAX_DOUBLE_DIGITS = 309


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < ":")


def is_plain_integer(text: Column) -> Column:
    """Return true for up to nine digits with no leading zeros, and false or null otherwise.

    If the cast value has as many digits as the string has bytes, the string contains only digits.
    """
    min_value = F.get(F.expr(_MIN_VALUE_BY_LENGTH), F.octet_length(text))
    return _starts_with_digit(text) & (min_value <= text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal as a double. Sign, point, exponent and space padding are optional."""
    use_fast_path = _starts_with_digit(text) & (
        F.octet_length(text) < _MAX_DOUBLE_DIGITS
    )
    # Appending an exponent makes the cast reject anything but digits and a decimal point.
    fast_value = F.when(
        use_fast_path & ~text.contains(","),
        F.concat(text, F.lit("e0")).try_cast("double"),
    )
    value = text.try_cast("double")
    return F.coalesce(
        fast_value,
        F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value),
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, rounding half away from zero: ``1.5`` is 2, ``1e2`` is 100."""
    # Detect near-zero values as doubles to keep extreme exponents out of decimal arithmetic.
    is_near_zero = F.abs(text.try_cast("double")) < 0.25
    rounded = F.when(is_near_zero, 0).otherwise(
        text.try_cast("decimal(11,0)").try_cast("int")
    )
    return F.when(is_plain_integer(text), text.try_cast("int")).when(
        text.rlike(_NUMBER_PATTERN), rounded
    )


def parse_digits(text: Column, kind: str = "int") -> Column:
    """Parse a digits-only string, with an optional sign, as the integer type ``kind``."""
    return F.when(
        is_plain_integer(text) | text.rlike(_INTEGER_PATTERN), text.try_cast(kind)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid eight-digit ``yyyyMMdd`` date, independent of the session time zone."""
    # Slice as binary to avoid the cost of scanning for character boundaries.
    digits, dash = text.cast("binary"), F.lit(b"-")
    iso_date = F.concat(
        digits.substr(1, 4), dash, digits.substr(5, 2), dash, digits.substr(7, 2)
    )
    is_valid_format = (F.octet_length(text) == 8) & (
        is_plain_integer(text) | text.rlike(_DATE_PATTERN)
    )
    return F.when(is_valid_format, iso_date.cast("string").try_cast("date"))


def require_date(text: Column) -> Column:
    """Like :func:`parse_date`, but fail the job if a non-null value is not a valid date."""
    parse_error = F.raise_error(F.format_string("malformed date '%s'", text))
    return F.when(text.isNotNull(), F.coalesce(parse_date(text), parse_error))
