"""Column expressions for text: stripping, labels, ids and number formatting.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.isspace`` accepts: ASCII tab to carriage
# return, the file/group/record/unit separators, space, next line, no-break
# space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.  ``trim`` only removes the plain space.
UNICODE_SPACE_CLASS = (
    "[\\x{09}-\\x{0d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
_OUTER_SPACE = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove outer white space of any Unicode kind (tabs, no-break, em spaces)."""
    return F.regexp_replace(col_of(c), _OUTER_SPACE, "")


def normalized_name(c: str | Column) -> Column:
    """Stripped and lower-cased text, used to match names typed in different ways."""
    return F.lower(strip_space(c))


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def joined_label(parts: list[str | Column], sep: str) -> Column:
    """Concatenate parts with ``sep``; a null part is empty and the separator stays."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(empty_if_null(p))
    return F.concat(*pieces)


def contains_ci(c: str | Column, word: str) -> Column:
    """Case-insensitive substring test; a null value contains nothing."""
    return F.coalesce(F.lower(col_of(c)).contains(word.lower()), F.lit(False))


def supervisor_code(number: str | Column) -> Column:
    """Supervisor id: a cyclic letter then the number (1 -> A1, 26 -> Z26, 27 -> A27)."""
    n = col_of(number).cast("int")
    letter = F.char(F.lit(65) + F.pmod(n - 1, F.lit(26)))
    return F.concat(letter, n.cast("string"))


def plain_number_text(c: str | Column, keep_fraction: bool = False) -> Column:
    """A floating value as plain decimal text, never with an exponent.

    Whole values lose their fraction (``2.0`` gives ``2``) unless
    ``keep_fraction`` is set (then ``0.0`` gives ``0.0``).  Other values use
    the shortest decimal that reads back to the same double.
    """
    x = col_of(c).cast("double")
    shortest = x.cast("string")
    is_whole = (~F.isnan(x)) & (F.abs(x) < F.lit(1e18)) & (x == F.floor(x))
    whole = F.floor(x).cast("long").cast("string")
    if keep_fraction:
        whole = F.concat(whole, F.lit(".0"))
    # Very small and large values print with an exponent: move the point in
    # their own digits, so that none is lost.
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(shortest, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
    exponent = F.substring_index(shortest, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(
        F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0")),
        F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(F.lit(".0" if keep_fraction else "")),
    )
    expanded = F.concat(F.when(x < 0, "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(is_whole, whole)
        .when(shortest.contains("E"), expanded)
        .otherwise(shortest)
    )


def value_text(c: Column, data_type: str) -> Column:
    """A compared answer as text: text unchanged, integers as written,
    floating numbers in plain decimal without a fraction when whole."""
    if data_type in ("double", "float") or data_type.startswith("decimal"):
        return plain_number_text(c)
    return c.cast("string")


def percent_text(x: str | Column, decimals: int = 2) -> Column:
    """A percentage value as text with fixed decimals and a '%' sign ('75.00%').

    ``format_number`` rounds the exact binary value correctly, as Python's
    formatting does; ``format_string('%.2f')`` rounds half up on the shortest
    digits and differs on values such as 0.125.  Grouping commas are removed.
    """
    text = F.regexp_replace(F.format_number(col_of(x), decimals), ",", "")
    return F.concat(text, F.lit("%"))


def round_half_even(x: str | Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places, halves to even on its binary value."""
    scale = float(10**decimals)
    return F.rint(col_of(x) * F.lit(scale)) / F.lit(scale)


def thousands_text(x: str | Column) -> Column:
    """A whole number with thousands separators ('12,345'), for summaries."""
    return F.format_number(col_of(x).cast("long"), 0)


def signed_text(x: str | Column) -> Column:
    """A whole number with its sign ('+1', '-1'), as comparison scores are shown."""
    return F.format_string("%+d", col_of(x).cast("int"))


def exact_mean(x: str | Column, scale: int = 20) -> Column:
    """Mean of a floating column that does not depend on summation order.

    Values are summed as decimals with ``scale`` places: 20 hold every digit of
    a value of at least 0.001, with sums up to 10^18 (exact, whatever the
    order partial sums arrive in); the sum is rounded to a double once and
    divided by the count; null when there is no value.
    """
    c = col_of(x)
    total = F.sum(c.cast(f"decimal(38,{scale})")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))
