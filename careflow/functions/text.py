"""Column expressions for mapping codes, formatting labels and normalising names."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.functions.periods import MONTH_STRINGS

# Labels for the sex codes in admission records, and the fallback for any other value.
SEX_LABELS = {"1": "Masculino", "3": "Feminino"}
UNKNOWN_SEX = "Ignorado"

AGE_BAND_YEARS = 10
OLDEST_AGE_BAND = 80

# Portuguese month abbreviations, January to December.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)


def decode(
    code: Column, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up a code's label in a small mapping, using ``default`` for unknown or null codes."""
    keys, values = (
        F.lit(list(items)).cast("array<string>") for items in (labels, labels.values())
    )
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(keys, values), code), F.lit(default)
    )


def sex_label(code: Column) -> Column:
    """Map a sex code to its label."""
    return decode(code, SEX_LABELS, UNKNOWN_SEX)


def month_label(month_text: Column) -> Column:
    """Map a two-digit month to its Portuguese abbreviation."""
    return decode(month_text, dict(zip(MONTH_STRINGS, MONTH_NAMES)))


def count_label(count: Column) -> Column:
    """Format a count with dots as thousands separators, regardless of locale."""
    return F.translate(F.format_number(count, 0), ",", ".")


def state_code(authority_code: Column) -> Column:
    """Extract the state prefix from a six-digit municipality or authority code."""
    return authority_code.substr(1, 2)


def file_name(path: Column) -> Column:
    """Extract the file name from a path."""
    return F.substring_index(path, "/", -1)


def diagnosis_code(text: Column) -> Column:
    """Trim and uppercase a diagnosis code, returning null if it is blank."""
    return F.when(F.trim(text) != "", F.upper(F.trim(text)))


def diagnosis_group(text: Column) -> Column:
    """Return the uppercased first character of a diagnosis, or null if not an ASCII letter."""
    first_char = F.trim(text).substr(1, 1)
    return F.when(
        first_char.between("A", "Z") | first_char.between("a", "z"), F.upper(first_char)
    )


def age_band(age: Column) -> Column:
    """Return the lower bound of the age band, or null for a negative age."""
    return F.when(age >= 0, F.least(age - age % AGE_BAND_YEARS, F.lit(OLDEST_AGE_BAND)))


def match_key(name: Column) -> Column:
    """Normalise a name for matching by trimming it, stripping accents and uppercasing it."""
    accented, unaccented = _build_accent_table()
    return F.upper(
        F.regexp_replace(F.translate(F.trim(name), accented, unaccented), r"\p{M}", "")
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build ``F.translate`` arguments mapping characters to their NFD base without diacritics."""
    base_by_char = {}
    for char in map(chr, range(0x10000)):
        decomposed = unicodedata.normalize("NFD", char)
        if decomposed != char:
            base_chars = [
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            ]
            if len(base_chars) == 1 and ord(base_chars[0]) < 0x10000:
                base_by_char[char] = base_chars[0]
    return "".join(base_by_char), "".join(base_by_char.values())
