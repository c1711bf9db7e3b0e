"""Column expressions for cleaning, parsing and sorting strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separators U+001C to U+001F. Excludes the byte-order mark.
_WHITE_SPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def cleaned(text: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def decoded(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Return null for invalid input, including decimals and padded text."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def path_sort_key(path: Column | str) -> Column:
    """Return a key that sorts paths by component, so that `a/z` comes before `a-b/c`."""
    return F.replace(path, F.lit("/"), F.lit("\x00"))
