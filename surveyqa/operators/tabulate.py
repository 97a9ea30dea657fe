"""Tabulation: group counts, two-way tables and frequency tables.

Frequency tables count households, not forms: the earliest form of every
household id is kept first (missing ids form one group).  Percentages are
rounded half to even on the binary value (1 of 32 gives 3.12) and printed
with two decimals.  Totals over the aggregated rows use a window on those
few rows, never on the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyqa.functions.predicates import eligible_interview
from surveyqa.functions.text import percent_text, round_half_even
from surveyqa.operators.cleaning import KEY, filter_lga, first_per_household

CATEGORICAL_ANSWERS = ("found", "present", "consent", "nets_ok", "net_source")

_AGGS = {
    "count": F.count,
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
}


def submissions_by_group(df: DataFrame, index: str = "lga", value: str = "people", key: str = KEY) -> DataFrame:
    """Per non-null group: rows with a ``value`` answer, and distinct households."""
    return (
        df.where(F.col(index).isNotNull())
        .groupBy(index)
        .agg(
            F.count(F.col(value)).alias("total_submissions"),
            F.count_distinct(F.col(key)).alias("valid_submissions"),
        )
    )


def submissions_with_total(df: DataFrame, index: str = "lga", value: str = "people", key: str = KEY) -> DataFrame:
    """The group table plus a ``Total`` row summing the groups.

    A household seen in two groups counts in both, so the total of distinct
    households is a sum of per-group counts, not a distinct count.
    """
    g = submissions_by_group(df, index, value, key)
    total = g.agg(
        F.lit("Total").alias(index),
        F.coalesce(F.sum("total_submissions"), F.lit(0)).cast("long").alias("total_submissions"),
        F.coalesce(F.sum("valid_submissions"), F.lit(0)).cast("long").alias("valid_submissions"),
    )
    rows = g.select(index, F.lit(False).alias("is_total"), "total_submissions", "valid_submissions")
    return rows.unionByName(total.select(index, F.lit(True).alias("is_total"), "total_submissions", "valid_submissions"))


def cross_tab(
    df: DataFrame,
    index: str,
    columns: str,
    values: Sequence[str],
    value: str,
    agg: str = "count",
) -> DataFrame:
    """Two-way table: one row per non-null ``index`` value that has one of the
    column ``values``; one cell per value aggregating ``value``.

    The column values are given, which fixes the schema and needs no pass to
    discover them; each cell is a conditional aggregate in one hash
    aggregation.  Empty ``count`` cells are 0, other empty cells null.
    """
    if agg not in _AGGS:
        raise ValueError(f"agg must be one of {sorted(_AGGS)}")
    fn = _AGGS[agg]
    kept = df.where(F.col(index).isNotNull() & F.col(columns).isin(list(values)))
    cells = [fn(F.when(F.col(columns) == F.lit(v), F.col(value))).alias(v) for v in values]
    return kept.groupBy(index).agg(*cells)


def percent_of_total(counts: DataFrame, groups: Sequence[str], decimals: int = 2) -> DataFrame:
    """Add ``percentage``: each ``frequency`` as a share of its group's total,
    rounded half to even and printed with ``decimals`` places.

    The window runs over aggregated rows (one per answer), not over forms.
    """
    total = F.sum("frequency").over(Window.partitionBy(*groups))
    pct = round_half_even(F.col("frequency") / total * F.lit(100.0), decimals)
    return counts.withColumn("percentage", percent_text(pct, decimals))


def _answer_counts(kept: DataFrame, variable: str, groups: Sequence[str] = ()) -> DataFrame:
    return (
        kept.where(F.col(variable).isNotNull())
        .groupBy(*groups, F.col(variable).cast("string").alias("answer"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def _with_totals(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    totals = rows.groupBy(*groups).agg(F.sum("frequency").cast("long").alias("frequency"))
    totals = totals.select(
        *groups, F.lit("Total").alias("answer"), F.lit(True).alias("is_total"), "frequency",
        F.lit("100.00%").alias("percentage"),
    )
    body = rows.select(*groups, "answer", F.lit(False).alias("is_total"), "frequency", "percentage")
    return body.unionByName(totals)


def frequency_table(
    df: DataFrame, variable: str = "nets_ok", lga: str | Column | None = None, key: str = KEY
) -> DataFrame:
    """Households per non-null answer with a percentage, plus a ``Total`` row.

    The LGA filter applies first, then one form per household is kept.  The
    Total row is always present (0 when nothing was answered).
    """
    kept = first_per_household(filter_lga(df, lga), key)
    rows = percent_of_total(_answer_counts(kept, variable), [])
    total = rows.agg(
        F.lit("Total").alias("answer"), F.lit(True).alias("is_total"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("frequency"),
        F.lit("100.00%").alias("percentage"),
    )
    body = rows.select("answer", F.lit(False).alias("is_total"), "frequency", "percentage")
    return body.unionByName(total)


def frequency_counts(
    df: DataFrame, variable: str = "nets_ok", lga: str | Column | None = None, key: str = KEY
) -> DataFrame:
    """Households per answer and their share to one decimal — chart data."""
    kept = first_per_household(filter_lga(df, lga), key)
    counts = _answer_counts(kept, variable)
    total = F.sum("frequency").over(Window.partitionBy())
    share = round_half_even(F.col("frequency") / total * F.lit(100.0), 1)
    return counts.select("answer", F.col("frequency").alias("households"), share.alias("share"))


def frequency_by_lga(df: DataFrame, variable: str = "nets_ok", key: str = KEY) -> DataFrame:
    """Every LGA's frequency table at once (without Total rows).

    One form per (LGA, household) is kept, so a household seen under two LGAs
    counts in both.
    """
    scoped = df.where(F.col("lga").isNotNull())
    w = Window.partitionBy("lga", key).orderBy("row_id")
    kept = scoped.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    rows = percent_of_total(_answer_counts(kept, variable, ["lga"]), ["lga"])
    return rows.select("lga", "answer", "frequency", "percentage")


def eligible_frequency_table(df: DataFrame, variable: str = "nets_ok", key: str = KEY) -> DataFrame:
    """The frequency table over eligible interviews only."""
    return frequency_table(df.where(eligible_interview()), variable, None, key)


def campaign_results(df: DataFrame, key: str = KEY) -> DataFrame:
    """Per LGA and overall: households, people, campaign nets, and two shares.

    Counts the first eligible interview of every household.  ``hung_pct`` is
    the share of nets that hang; ``covered_pct`` the nets that hang per
    sleeping space (over 100 where there are more nets than spaces).  A share
    only uses rows that answered both of its questions, and is 0 without any.
    """
    kept = first_per_household(df.where(eligible_interview()), key)
    hung, packed, spaces = F.col("nets_hung"), F.col("nets_not_hung"), F.col("sleeping_spaces")
    both, slept = hung.isNotNull() & packed.isNotNull(), hung.isNotNull() & spaces.isNotNull()
    sums = {
        "people": F.col("people"), "nets_hung": hung, "nets_not_hung": packed,
        "_hung": F.when(both, hung), "_nets": F.when(both, hung + packed),
        "_covered": F.when(slept, hung), "_spaces": F.when(slept, spaces),
    }
    groups = kept.groupBy("lga").agg(
        F.count(F.lit(1)).alias("households"), *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()])
    total = groups.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("households", *sums)])
    rows = groups.withColumn("is_total", F.lit(False)).unionByName(
        total.select(F.lit("Total").alias("lga"), "*", F.lit(True).alias("is_total")))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.lit(100.0) * F.col(part), F.col(whole).cast("double")), F.lit(0.0))

    return rows.select(
        "lga", "is_total", "households", "people", "nets_hung", "nets_not_hung",
        share("_hung", "_nets").alias("hung_pct"), share("_covered", "_spaces").alias("covered_pct"))


def frequency_tables(
    df: DataFrame, variables: Sequence[str] = CATEGORICAL_ANSWERS, key: str = KEY
) -> DataFrame:
    """Frequency tables of several answers in one pass, with Total rows.

    The first form per household is kept once; the answers are unpivoted to
    ``(variable, answer)`` and counted together.
    """
    kept = first_per_household(df, key)
    entries = [F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("answer")) for v in variables]
    long = kept.select(F.inline(F.array(*entries))).where(F.col("answer").isNotNull())
    counts = long.groupBy("variable", "answer").agg(F.count(F.lit(1)).alias("frequency"))
    rows = _with_totals(percent_of_total(counts, ["variable"]), ["variable"])
    # A variable that nobody answered has no rows to add up; its Total is 0.
    answered = [F.struct(F.lit(v).alias("variable"), F.count(v).alias("n")) for v in variables]
    unanswered = kept.agg(F.array(*answered).alias("v")).select(F.inline("v")).where("n = 0").select(
        "variable", F.lit("Total").alias("answer"), F.lit(True).alias("is_total"),
        F.col("n").alias("frequency"), F.lit("100.00%").alias("percentage"))
    return rows.unionByName(unanswered)


def pair_statistics(df: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """``count, sum, min, max`` of ``value`` for every pair of a row and a column value that occurs.

    Rows without a row or column value are left out.
    """
    return df.where(F.col(row).isNotNull() & F.col(column).isNotNull()).groupBy(row, column).agg(
        F.count(value).alias("count"), F.sum(value).alias("sum"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.count("*").alias("rows"))


def commonest(pairs: DataFrame, column: str, most: int) -> list:
    """The column values of most rows, at most ``most`` of them, in order."""
    top = pairs.groupBy(column).agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), column).limit(most)
    return sorted(r[0] for r in top.collect())


def pivot_cells(pairs: DataFrame, row: str, column: str, columns: Sequence) -> DataFrame:
    """A cell with ``count, sum, mean, min, max`` for every row value and each of ``columns``.

    ``pairs`` comes from :func:`pair_statistics`.  Pairs that do not occur count
    0 and have no other figures.  Column values that ``columns`` lacks are
    gathered in one column, whose value is null, so that counts add up.
    """
    kept = F.array(*map(F.lit, columns)).cast(f"array<{dict(pairs.dtypes)[column]}>")
    cells = pairs.withColumn(column, F.when(F.array_contains(kept, F.col(column)), F.col(column))).groupBy(row, column).agg(
        F.sum("count").alias("count"), F.sum("sum").alias("sum"),
        F.min("min").alias("min"), F.max("max").alias("max"))
    empty = cells.groupBy(row).agg(F.collect_list(column).alias("_there")).select(
        row, F.explode(F.array_except(kept, "_there")).alias(column), F.lit(0).cast("long").alias("count"))
    return cells.unionByName(empty, allowMissingColumns=True).select(
        row, column, "count", "sum", F.try_divide(F.col("sum").cast("double"), F.col("count")).alias("mean"), "min", "max")


def column_names(values: Sequence, taken: Sequence[str]) -> list[str]:
    """A name for each column value that differs from all others by more than case."""
    used, names = {name.lower() for name in taken}, []
    for value in values:
        name = str(value) if str(value).strip() else f"({value})"
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names


def wide_pivot(cells: DataFrame, row: str, column: str, columns: Sequence, names: Sequence[str], agg: str) -> DataFrame:
    """One row per row value and one column per value of ``columns``, named ``names``, with one figure of the cells."""
    if agg not in PIVOT_FIGURES:
        raise ValueError(f"agg must be one of {', '.join(PIVOT_FIGURES)}, not {agg!r}")
    return cells.groupBy(row).pivot(column, list(columns)).agg(F.first(agg)).toDF(row, *names)


PIVOT_FIGURES = ("count", "sum", "mean", "min", "max")
