"""Column expressions for normalising manually entered text and parsing it into numbers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lesionlake.functions.numbers import finite_or_null

# All characters with the Unicode White_Space property. Spark's `trim` removes only ASCII spaces.
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# ASCII digits with an optional sign, decimal point and exponent. A plain cast would also accept '6f' and 'NaN'.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Accepted string values for each label.
POSITIVE_LABEL_VALUES = ("yes", "1", "true")
NEGATIVE_LABEL_VALUES = ("no", "0", "false")


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def normalise_text(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert to lowercase."""
    return F.lower(strip(text))


def normalise_header(text: Column | str) -> Column:
    """Normalise a column header, e.g. ' Body Site ' becomes 'body_site'."""
    return F.translate(normalise_text(text), " ", "_")


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, returning null for invalid or non-finite values."""
    stripped = strip(text)
    return F.when(
        stripped.rlike(DECIMAL_PATTERN), finite_or_null(stripped.try_cast("double"))
    )


def parse_label(text: Column | str) -> Column:
    """Parse a label as 1 or 0, ignoring case and padding. Unrecognised values such as '1.0' become null."""
    normalised = normalise_text(text)
    return F.when(normalised.isin(*NEGATIVE_LABEL_VALUES), 0).when(
        normalised.isin(*POSITIVE_LABEL_VALUES), 1
    )
