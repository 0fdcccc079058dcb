"""Parse numbers and labels from raw text, using ASCII rules for whitespace and case."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenhouse.model import AGE_GROUPS, ALL_AGES, BOTH_SEXES

WHITESPACE = " \t\n\x0b\f\r"

_INTEGER_PATTERN = r"\A\s*[+-]?\d{1,9}\s*\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def read_integer(text: Column) -> Column:
    """Parse one to nine digits with optional sign and surrounding whitespace; null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def read_number(text: Column) -> Column:
    """Parse a number such as `7`, `2.5`, `.5` or `1e-7`; null if invalid.

    A plain cast is too lenient: it also accepts `NaN`, `Infinity`, `1d` and `0x1p3`.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def read_code(text: Column) -> Column:
    """Parse a numeric code in canonical form: `1` is valid, while `01` and `+1` return null."""
    code = text.try_cast("int")
    # Failed casts are slow, so first rule out words such as NULL, which sort after all digits.
    return F.when((text < ":") & (code.cast("string") == text), code)


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check for a substring, ignoring case. Unlike `upper`, this never maps sharp s to `SS`."""
    return text.rlike(rf"(?i)\Q{substring}\E")


def sex_from_text(text: Column) -> Column:
    """Return F if the text contains "female", else M if it contains "male", else B."""
    return (
        F.when(contains_ignore_case(text, "female"), "F")
        .when(contains_ignore_case(text, "male"), "M")
        .otherwise(BOTH_SEXES)
    )


def age_group_from_range(text: Column) -> Column:
    """Map a range such as `15-19 years` to an age group by its lower bound; null if no range."""
    start_age = F.nullif(F.regexp_extract(text, r"\A\s*(\d+)-\d", 1), F.lit("")).cast(
        "double"
    )
    groups_desc = [
        (code, age) for _, code, _, age, _ in AGE_GROUPS[::-1] if code != ALL_AGES
    ]
    return F.coalesce(*[F.when(start_age >= age, code) for code, age in groups_desc])


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def drop_invalid_bytes(raw: Column) -> Column:
    """Decode UTF-8, dropping invalid byte sequences.

    Spark replaces invalid bytes with U+FFFD. In the rare case that the input already contains
    that character, it is escaped while the replacements are removed.
    """

    def strip_invalid_utf8(column: Column) -> Column:
        return F.concat_ws(
            "", F.split(F.make_valid_utf8(column), _REPLACEMENT_CHARACTER)
        )

    text = sanitized = raw.cast("string")
    escapes = [("\x01", "\x01a"), (_REPLACEMENT_CHARACTER, "\x01b")]
    for original, escaped in escapes:
        sanitized = F.replace(sanitized, F.lit(original), F.lit(escaped))
    sanitized = strip_invalid_utf8(sanitized)
    for original, escaped in reversed(escapes):
        sanitized = F.replace(sanitized, F.lit(escaped), F.lit(original))
    return (
        F.when(F.is_valid_utf8(text), text)
        .when(text.contains(_REPLACEMENT_CHARACTER), sanitized)
        .otherwise(strip_invalid_utf8(text))
    )
