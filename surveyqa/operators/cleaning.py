"""Cleaning and coverage of submitted interview forms.

Household ids are compared exactly: case and spaces matter, ``''`` is an id,
and all missing ids count as one shared value.  Duplicate flags are set over
the whole table before any area filter, so a household filed under two LGAs
is flagged in both.

Group statistics are computed with aggregations (partial on the map side,
then merged), and joined back to rows only where rows need them; no window
sorts a whole household group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyqa.functions.predicates import Condition, Group, combine, eligible_interview, equals_param
from surveyqa.functions.text import joined_label, normalized_name, strip_space
from surveyqa.operators.compare import DEFAULT_VARIABLES, answer_key, column_types
from surveyqa.operators.ordering import around_first_rows, global_positions
from surveyqa.operators.skew import heavy_from_counts, salted_join

KEY = "household_id"
SKETCH_BITS = 14


def filter_lga(df: DataFrame, lga: str | Column | None = None, column: str = "lga") -> DataFrame:
    """Rows whose LGA equals ``lga`` exactly; ``None`` keeps every row."""
    cond = equals_param(column, lga)
    return df if cond is None else df.where(cond)


def village_label(df: DataFrame, lga: str = "lga", village: str = "village") -> DataFrame:
    """Add ``village_label``: LGA, one space, village; a missing part is empty."""
    return df.withColumn("village_label", joined_label([lga, village], " "))


def key_counts(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows per key value (missing keys form one group), as ``(_key, _rows)``."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))


def flag_duplicates(df: DataFrame, key: str = KEY, salt_from: str = "row_id") -> DataFrame:
    """Add ``is_duplicate``: another row has the same key (first occurrences too).

    Only keys seen more than once are joined back, with heavily repeated
    keys spread over several tasks (:func:`surveyqa.operators.skew.salted_join`).
    Without the key column nothing is flagged.
    """
    if key not in df.columns:
        return df.withColumn("is_duplicate", F.lit(False))
    counts = key_counts(df, key)
    repeated = counts.where(F.col("_rows") > 1).select("_key", F.lit(True).alias("_hit"))
    heavy = heavy_from_counts(counts, "_key", "_rows")
    joined = salted_join(df, repeated, key, "_key", "left", salt_from, heavy=heavy)
    flag = F.coalesce(F.col("_hit"), F.lit(False)).alias("is_duplicate")
    return joined.select(*[F.col(c) for c in df.columns], flag)


def flag_in_household_order(
    df: DataFrame, lga: str | Column | None = None, key: str = KEY, order: str = "row_id"
) -> DataFrame:
    """Rows of one LGA, or all, flagged by :func:`flag_duplicates` and sorted by :func:`household_order`.

    Flagging and then sorting would shuffle whole rows twice.  Here only keys
    and row numbers are flagged, over the whole table; each flagged row adds a
    mark that sorts next to it, so whole rows are shuffled once, for the sort.
    """
    narrow = df.select(*dict.fromkeys([key, order, "lga"]))
    marks = filter_lga(flag_duplicates(narrow, key, order), lga).where("is_duplicate").select(
        key, order, F.lit(True).alias("_mark"))
    both = filter_lga(df, lga).unionByName(marks, allowMissingColumns=True)
    ranges = both.repartitionByRange(*household_order(key, order)).withColumn("_missing", F.col(key).isNull())
    # A row and its mark form a group of their own, so a frequent key makes no large group.
    # The window sorts by these columns, which is household order; the sort after it is free.
    place = ["_missing", key, order]
    marked = F.coalesce(F.max("_mark").over(Window.partitionBy(*place)), F.lit(False))
    flagged = ranges.withColumn("is_duplicate", marked).where("_mark IS NULL")
    return flagged.sortWithinPartitions(*place).select(*df.columns, "is_duplicate")


def duplicates_only(df: DataFrame, lga: str | Column | None = None, key: str = KEY) -> DataFrame:
    """Flagged rows of one LGA (flags set over the whole table first)."""
    return filter_lga(flag_duplicates(df, key), lga).where(F.col("is_duplicate"))


def first_per_household(df: DataFrame, key: str = KEY, order: str = "row_id") -> DataFrame:
    """The earliest row (lowest ``order``) of every key; missing keys form one group.

    ``row_number() = 1`` lets Spark keep only the first row per key on the
    map side before the shuffle, so a heavily repeated key sends one row per
    map task rather than all of its rows.
    """
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def household_order(key: str = KEY, order: str = "row_id") -> list[Column]:
    """Household id ascending by code point, missing ids last, then sheet order."""
    return [F.asc_nulls_last(key), F.asc(order)]


def sort_by_household(df: DataFrame, key: str = KEY, order: str = "row_id") -> DataFrame:
    """Every row with its 1-based ``position`` in household order."""
    return global_positions(df, household_order(key, order))


def preview_rows(
    df: DataFrame, lga: str | Column | None = None, n: int = 100_000, key: str = KEY, order: str = "row_id"
) -> DataFrame:
    """The first ``n`` rows of an LGA in household order, with ``position``.

    ``orderBy().limit(n)`` would merge every input partition's top ``n`` in a
    single task — on a large table that is the whole LGA.  Instead the range
    that holds row ``n`` is found by counting, and only the rows up to its end
    are sorted, across tasks, and numbered with per-partition offsets.
    """
    first = around_first_rows(filter_lga(df, lga), n, key, order)
    numbered = global_positions(first, household_order(key, order))
    return numbered.where(F.col("position") <= n)


def coverage_aggs(key: str = KEY) -> list[Column]:
    """Rows, distinct present ids, and surplus rows of repeated present ids."""
    return [
        F.count(F.lit(1)).alias("total_submissions"),
        F.count_distinct(F.col(key)).alias("valid_submissions"),
        (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("duplicate_count"),
    ]


def coverage_counts(df: DataFrame, lga: str | Column | None = None, key: str = KEY) -> DataFrame:
    """One row: total, valid (distinct ids) and duplicate (surplus) counts.

    Missing ids count only in the total: total = valid + duplicates + missing.
    """
    return filter_lga(df, lga).agg(*coverage_aggs(key))


def total_submissions(df: DataFrame, lga: str | Column | None = None) -> DataFrame:
    """One row: the number of forms (of one LGA, or all)."""
    return coverage_counts(df, lga).select("total_submissions")


def valid_submissions(df: DataFrame, lga: str | Column | None = None, key: str = KEY) -> DataFrame:
    """One row: distinct present household ids."""
    return coverage_counts(df, lga, key).select("valid_submissions")


def duplicate_count(df: DataFrame, lga: str | Column | None = None, key: str = KEY) -> DataFrame:
    """One row: surplus forms of repeated present ids (rows minus distinct ids)."""
    return coverage_counts(df, lga, key).select("duplicate_count")


def coverage_by(df: DataFrame, groups: Sequence[str], key: str = KEY) -> DataFrame:
    """Coverage counts per group value (a missing value is its own group)."""
    return df.groupBy(*groups).agg(*coverage_aggs(key))


def duplicate_groups(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per repeated key: rows, distinct forms, first row, LGAs, enumerators.

    Rows of keys seen once are dropped first (a cheap count per key), so the
    set-collecting aggregation only sees the repeated households.
    """
    counts = key_counts(df, key)
    repeated = counts.where(F.col("_rows") > 1).select("_key")
    df = salted_join(df, repeated, key, "_key", "left_semi", heavy=heavy_from_counts(counts, "_key", "_rows"))
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("submission_uuid").alias("distinct_forms"),
        F.min("row_id").alias("first_row_id"),
        F.array_sort(F.collect_set("lga")).alias("lgas"),
        F.array_sort(F.collect_set("enumerator_id")).alias("enumerators"),
    )
    return g.where(F.col("rows") > 1)


def eligible_interviews(df: DataFrame) -> DataFrame:
    """Interviews where the household was found, someone present and consent given."""
    return df.where(eligible_interview())


def criteria_filter(df: DataFrame, conditions: Sequence[Condition | Group], logic: str = "and") -> DataFrame:
    """Rows meeting the ad hoc conditions and groups, combined by AND or OR."""
    return df.where(combine(conditions, logic))


def daily_progress(df: DataFrame, key: str = KEY) -> DataFrame:
    """Per interview day and LGA: rows, distinct households and eligible interviews."""
    return df.groupBy(F.to_date("interviewed_at").alias("interview_date"), "lga").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct(F.col(key)).alias("households"),
        F.count_if(eligible_interview()).alias("eligible"),
    )


def approx_households(df: DataFrame, groups: Sequence[str], key: str = KEY) -> DataFrame:
    """Per group: exact row count and a HyperLogLog estimate of distinct ids."""
    return estimated_households(household_sketches(df, groups, key), groups)


def household_sketches(df: DataFrame, groups: Sequence[str | Column], key: str = KEY) -> DataFrame:
    """Per group: the number of forms and a sketch of their household ids.

    Stored sketches can be merged later, for example those of some days.  A
    sketch keeps a few kilobytes per group whatever the data size; its 2^14
    registers keep estimates well inside 5%, also for groups of a few ids.
    Sketches pass over empty text, so every id gets a character in front.
    """
    marked = F.concat(F.lit("="), F.col(key).cast("string"))
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("submissions"), F.hll_sketch_agg(marked, F.lit(SKETCH_BITS)).alias("sketch"))


def estimated_households(sketches: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Merge stored sketches by ``groups``: forms and estimated distinct households."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy(*groups).agg(
        F.sum("submissions").alias("submissions"),
        F.coalesce(merged, F.lit(0)).cast("double").alias("households_estimate"))


def clean_submissions(
    df: DataFrame, key: str = KEY, lga: str | Column | None = None, in_order: bool = False
) -> DataFrame:
    """Label every row, flag repeated ids, and put ``is_duplicate`` first.

    No row is removed and every input column passes through unchanged.  With
    ``lga`` only its rows are kept (flags set over the whole table first);
    with ``in_order`` they are sorted by :func:`household_order`.
    """
    flagged = flag_in_household_order(df, lga, key) if in_order else filter_lga(flag_duplicates(df, key), lga)
    flagged = village_label(flagged)
    rest = [c for c in flagged.columns if c not in ("is_duplicate", "village_label")]
    return flagged.select("is_duplicate", "village_label", *rest)


def resolve_duplicates(
    df: DataFrame, variables: Sequence[str] = DEFAULT_VARIABLES, key: str = KEY, order: str = "row_id"
) -> DataFrame:
    """One row per repeat of a household's first form, saying what kind of repeat it is.

    ``resent``: an earlier row of the household has the same form id.
    ``same_answers``: no answer differs from the first row's.  ``conflict``:
    some do, and ``differs_in`` names them.  Missing ids are no household.

    Only repeated households are joined back; their first rows come from an
    aggregation, so a heavily repeated id never meets in one task.
    """
    types = column_types(df)
    answers = [answer_key(F.col(v), types[v], types[v]).alias(v) for v in variables]
    forms = df.where(F.col(key).isNotNull()).select(order, key, "submission_uuid", F.struct(*answers).alias("answers"))
    groups = forms.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(order, "answers")).alias("_first"))
    repeated = groups.where(F.col("_rows") > 1)
    heavy = heavy_from_counts(groups, "_key", "_rows")
    rows = salted_join(forms, repeated.drop("_rows"), key, "_key", "inner", order, null_safe=False, heavy=heavy)
    sent = forms.groupBy(F.col(key).alias("_sent_key"), F.col("submission_uuid").alias("_uuid")).agg(
        F.min(order).alias("_sent"), F.count(F.lit(1)).alias("_times")).where(F.col("_times") > 1)
    rows = rows.where(F.col(order) > F.col(f"_first.{order}")).join(
        sent, (F.col(key) == F.col("_sent_key")) & (F.col("submission_uuid") == F.col("_uuid")), "left")
    differs = F.filter(
        F.array(*[F.when(~F.col(f"answers.{v}").eqNullSafe(F.col(f"_first.answers.{v}")), F.lit(v)) for v in variables]),
        lambda v: v.isNotNull())
    kind = (
        F.when(F.col("_sent") < F.col(order), "resent").when(F.size(differs) == 0, "same_answers").otherwise("conflict"))
    return rows.select(
        order, F.col(f"_first.{order}").alias(f"first_{order}"), key, kind.alias("kind"), differs.alias("differs_in"))


_SHARED_COLUMNS = (
    "household_id", "lga", "ward", "village", "village_label", "enumerator_id", "submitted_at", "found", "present",
    "consent", "people", "sleeping_spaces", "nets_hung", "nets_not_hung", "nets_ok",
)


def consolidate(submissions: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Server forms and workbook rows in one table, repeated households flagged across both.

    No row is removed.  ``source`` and ``source_id`` (with ``sheet_row`` for
    workbooks) tell where a row comes from.
    """
    server = village_label(submissions).select(
        F.lit("server").alias("source"), F.col("row_id").alias("source_id"),
        F.lit(None).cast("int").alias("sheet_row"), *_SHARED_COLUMNS)
    sheets = village_label(workbook_rows).withColumnRenamed("submitted_on", "submitted_at").select(
        F.lit("workbook").alias("source"), F.col("upload_id").alias("source_id"), "sheet_row", *_SHARED_COLUMNS)
    both = server.unionByName(sheets).withColumn("_place", F.struct("source_id", "sheet_row"))
    return flag_duplicates(both, salt_from="_place").drop("_place")


DAY_MICROS = 86_400_000_000


def late_arrivals(df: DataFrame, late_days: int = 1, very_late_days: int = 10) -> DataFrame:
    """Per interview day and LGA: forms, forms received ``late_days`` or more
    after the interview, forms received more than ``very_late_days`` after,
    and the longest delay in hours — to chase devices that sync late."""
    delay = F.timestamp_diff("MICROSECOND", F.col("interviewed_at"), F.col("submitted_at"))
    return df.groupBy(F.to_date("interviewed_at").alias("interview_date"), "lga").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(delay >= F.lit(late_days * DAY_MICROS)).alias("late"),
        F.count_if(delay > F.lit(very_late_days * DAY_MICROS)).alias("very_late"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def id_spelling_clashes(df: DataFrame, key: str = KEY) -> DataFrame:
    """Household ids that differ only in case or outer white space.

    The exact duplicate flag treats ``ab-1`` and ``AB-1 `` as different
    households; this lists such groups with their spellings and forms.
    """
    norm = F.upper(strip_space(F.col(key)))
    g = df.where(F.col(key).isNotNull()).groupBy(norm.alias("normalized_id")).agg(
        F.array_sort(F.collect_set(key)).alias("spellings"),
        F.count(F.lit(1)).alias("forms"),
    )
    return g.where(F.size("spellings") > 1)


def enumerator_daily_load(df: DataFrame, key: str = KEY) -> DataFrame:
    """Per enumerator and interview day: forms, distinct villages (names
    compared after stripping and ignoring case) and distinct households."""
    return df.groupBy("enumerator_id", F.to_date("interviewed_at").alias("interview_date")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct(normalized_name("village")).alias("villages"),
        F.count_distinct(F.col(key)).alias("households"),
    )


def household_register(points: DataFrame, submissions: DataFrame, workbook_rows: DataFrame, revisits: DataFrame,
                       key: str = KEY) -> DataFrame:
    """One row per known household, with the places where it is on record.

    Households are told apart by their id without outer white space and case;
    rows without an id are left out.  ``spellings`` and ``lgas`` are sorted.  A
    form sent twice counts as one interview.
    """
    def records(df: DataFrame, source: str, lga: Column, form: Column) -> DataFrame:
        return df.select(
            normalized_name(key).alias("household"), F.col(key).alias("spelling"), lga.alias("lga"),
            F.lit(source).alias("source"), form.alias("form"))

    nothing = F.lit(None).cast("string")
    known = (
        records(points, "points", F.col("lga"), nothing)
        .unionByName(records(submissions, "interviews", F.col("lga"), F.col("submission_uuid")))
        .unionByName(records(workbook_rows, "workbooks", F.col("lga"), nothing))
        .unionByName(records(revisits, "revisits", nothing, nothing))
        .where("household <> ''")
    )
    rows = lambda source: F.count_if(F.col("source") == source)
    return known.groupBy("household").agg(
        F.array_sort(F.collect_set("spelling")).alias("spellings"), rows("points").alias("points"),
        F.count_distinct("form").alias("interviews"), rows("workbooks").alias("workbook_forms"),
        rows("revisits").alias("revisits"), F.array_sort(F.collect_set(normalized_name("lga"))).alias("lgas"))
