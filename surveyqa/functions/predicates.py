"""Row predicates shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyqa.functions.text import col_of, contains_ci


def eligible_interview(
    found: str = "found", present: str = "present", consent: str = "consent"
) -> Column:
    """The household was found, someone was present (or will return) and consented.

    Each test is a case-insensitive substring test, so ``yes_verbal`` passes
    and a null answer fails.
    """
    return (
        contains_ci(found, "yes")
        & (contains_ci(present, "yes") | contains_ci(present, "no_but_will_return"))
        & contains_ci(consent, "yes")
    )


def equals_param(column: str, value: str | Column | None) -> Column | None:
    """Exact comparison with a parameter; ``None`` means no condition."""
    if value is None:
        return None
    return F.col(column) == (value if isinstance(value, Column) else F.lit(value))


@dataclass(frozen=True)
class Condition:
    """One ad hoc condition of a criteria filter.

    ``op`` is one of ``eq``, ``ne``, ``gt``, ``ge``, ``lt``, ``le``,
    ``between`` (``value`` is a pair), ``empty`` (null or ''), ``not_empty``,
    ``contains``, ``starts_with`` and ``ends_with`` (text, with
    ``ignore_case``).  A condition on a null value is false except ``empty``.
    With ``negate`` it keeps exactly the rows it would otherwise leave out.
    """

    column: str
    op: str
    value: object = None
    ignore_case: bool = False
    negate: bool = False

    def to_column(self) -> Column:
        return ~self._plain() if self.negate else self._plain()

    def _plain(self) -> Column:
        c = col_of(self.column)
        op, v = self.op, self.value
        if op == "empty":
            return c.isNull() | (c.cast("string") == F.lit(""))
        if op == "not_empty":
            return c.isNotNull() & (c.cast("string") != F.lit(""))
        if op in ("contains", "starts_with", "ends_with"):
            text, word = c.cast("string"), str(v)
            if self.ignore_case:
                text, word = F.lower(text), word.lower()
            method = {"contains": text.contains, "starts_with": text.startswith,
                      "ends_with": text.endswith}[op]
            return F.coalesce(method(F.lit(word)), F.lit(False))
        if op == "between":
            lo, hi = tuple(v)
            return F.coalesce(c.between(F.lit(lo), F.lit(hi)), F.lit(False))
        compare = {
            "eq": c.__eq__, "ne": c.__ne__, "gt": c.__gt__,
            "ge": c.__ge__, "lt": c.__lt__, "le": c.__le__,
        }[op]
        return F.coalesce(compare(F.lit(v)), F.lit(False))


@dataclass(frozen=True)
class Group:
    """Conditions and further groups joined by ``and`` or ``or``; ``negate`` keeps the other rows."""

    parts: tuple[Condition | Group, ...]
    logic: str = "and"
    negate: bool = False

    def to_column(self) -> Column:
        joined = combine(self.parts, self.logic)
        return ~joined if self.negate else joined


def combine(conditions: Sequence[Condition | Group], logic: str = "and") -> Column:
    """Combine conditions and groups with AND or OR into one predicate."""
    cols = [c.to_column() for c in conditions]
    if not cols:
        return F.lit(True)
    if logic.lower() == "or":
        return reduce(lambda a, b: a | b, cols)
    if logic.lower() == "and":
        return reduce(lambda a, b: a & b, cols)
    raise ValueError(f"logic must be 'and' or 'or', not {logic!r}")
