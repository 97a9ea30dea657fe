"""Re-interview comparison: how well do revisits agree with the main survey?

A *pair* is a main-survey submission and a revisit of the same household id
(exact text; by default a null id pairs with a null id).  Neither side is
deduplicated, so a household with ``m`` submissions and ``n`` revisits gives
``m * n`` pairs.  Each pair is compared on a list of variables; two answers
match when both are missing, or both are present and equal — numbers by
value (``2`` equals ``2.0``), text after lower-casing and stripping outer
white space of any Unicode kind.

Agreement figures never materialise the pairs.  Each side is reduced to
counts per ``(household, variable, normalised answer)``; the number of
matching pairs of a household on a variable is then the sum, over answers,
of ``main count * revisit count``, and the number of pairs is
``main rows * revisit rows``.  Those are joins of aggregated rows, so a
household id that holds a large share of the table (a placeholder or a null
id) neither multiplies the work nor lands in one task.  Only the operators
whose output *is* one row per pair (:func:`pair_visits`,
:func:`compare_detail`, :func:`mismatched_answers`) join row to row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyqa.functions.predicates import equals_param
from surveyqa.functions.text import joined_label, normalized_name, percent_text, value_text
from surveyqa.operators.skew import possible_matches, salted_join
from surveyqa.session import shared_dir

DEFAULT_VARIABLES = ("people", "sleeping_spaces", "nets_hung", "nets_not_hung", "nets_ok")
DEFAULT_THRESHOLD = 96.0

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def compared_variables(main: DataFrame, revisits: DataFrame, variables: Sequence[str]) -> list[str]:
    """The variables present on both sides, in the given order; others are skipped."""
    return [v for v in variables if v in main.columns and v in revisits.columns]


def answer_key(c: Column, own: T.DataType, other: T.DataType) -> Column:
    """Normalised answer text under which two equal answers coincide.

    Two integer columns compare exactly as integers; two numeric columns of
    which one is floating compare as doubles (``-0.0`` folded into ``0.0``);
    anything else compares as lower-cased text with outer white space removed.
    """
    if isinstance(own, _INTEGRAL) and isinstance(other, _INTEGRAL):
        return c.cast("long").cast("string")
    if isinstance(own, _NUMERIC) and isinstance(other, _NUMERIC):
        return (c.cast("double") + F.lit(0.0)).cast("string")
    return normalized_name(c.cast("string"))


def answers_match(a: Column, b: Column, a_type: T.DataType, b_type: T.DataType) -> Column:
    """True when both answers are missing or both are present and equal."""
    return answer_key(a, a_type, b_type).eqNullSafe(answer_key(b, b_type, a_type))


def column_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def answer_counts(
    df: DataFrame,
    other: DataFrame,
    key: str,
    variables: list[str],
    groups: Sequence[str],
) -> DataFrame:
    """Counts per (household, groups, variable index, normalised answer).

    Variable index 0 is a row counter (answer always null), so the same join
    that counts matching answers also counts pairs.
    """
    own_t, other_t = column_types(df), column_types(other)
    entries = [F.struct(F.lit(0).alias("var_idx"), F.lit(None).cast("string").alias("answer"))]
    for i, v in enumerate(variables, start=1):
        norm = answer_key(F.col(v), own_t[v], other_t[v])
        entries.append(F.struct(F.lit(i).alias("var_idx"), norm.alias("answer")))
    long = df.select(F.col(key).alias("hh"), *[F.col(g) for g in groups], F.inline(F.array(*entries)))
    return long.groupBy("hh", *groups, "var_idx", "answer").agg(F.count(F.lit(1)).alias("n"))


def revisited_rows(main: DataFrame, revisits: DataFrame, key: str = "household_id") -> DataFrame:
    """Main rows of households that were revisited (null matches null); no others can pair."""
    revisited = revisits.select(F.col(key).alias("_rk")).distinct()
    return salted_join(main, revisited, key, "_rk", "left_semi")


def _pair_products(
    main: DataFrame,
    revisits: DataFrame,
    variables: list[str],
    key: str,
    main_groups: Sequence[str],
    revisit_groups: Sequence[str],
    match_null_keys: bool,
) -> DataFrame:
    """One row per joined (household, variable, answer): main count times revisit count."""
    if not match_null_keys:
        main = main.where(F.col(key).isNotNull())
        revisits = revisits.where(F.col(key).isNotNull())
    # Only households that were revisited can pair.  Keeping those main rows
    # first (about one in ten) shuffles each main row once, narrow, instead
    # of shuffling one unpivoted row per variable for every main row.
    main = revisited_rows(main, revisits, key)
    m = answer_counts(main, revisits, key, variables, main_groups).alias("m")
    r = answer_counts(revisits, main, key, variables, revisit_groups).alias("r")
    cond = (
        F.col("m.hh").eqNullSafe(F.col("r.hh"))
        & (F.col("m.var_idx") == F.col("r.var_idx"))
        & F.col("m.answer").eqNullSafe(F.col("r.answer"))
    )
    return m.join(r, cond, "inner").select(
        *[F.col(f"m.{g}") for g in main_groups],
        *[F.col(f"r.{g}") for g in revisit_groups],
        F.col("m.var_idx").alias("var_idx"),
        (F.col("m.n") * F.col("r.n")).alias("prod"),
    )


def _sums(products: DataFrame, groups: Sequence[str], nvars: int) -> DataFrame:
    """Pairs and per-variable matches, one row per group."""
    aggs = [F.coalesce(F.sum(F.when(F.col("var_idx") == 0, F.col("prod"))), F.lit(0)).alias("pairs")]
    aggs += [
        F.coalesce(F.sum(F.when(F.col("var_idx") == i, F.col("prod"))), F.lit(0)).alias(f"m{i}")
        for i in range(1, nvars + 1)
    ]
    return products.groupBy(*groups).agg(*aggs)


def _per_variable(sums: DataFrame, variables: list[str], groups: Sequence[str]) -> DataFrame:
    entries = [
        F.struct(
            F.lit(i).alias("var_pos"),
            F.lit(v).alias("variable"),
            F.col(f"m{i}").cast("long").alias("matches"),
        )
        for i, v in enumerate(variables, start=1)
    ]
    return sums.select(*groups, F.col("pairs").cast("long").alias("pairs"), F.inline(F.array(*entries)))


def score_of(match: Column) -> Column:
    """+1 for a matching answer, -1 otherwise."""
    return F.when(match, F.lit(1)).otherwise(F.lit(-1))


def rate(matches: Column, total: Column) -> Column:
    """100 * matches / total, unrounded; 0 when there is nothing to compare."""
    return F.coalesce(F.try_divide(F.lit(100.0) * matches, total.cast("double")), F.lit(0.0))


def _filter_main(main: DataFrame, lga: str | Column | None) -> DataFrame:
    cond = equals_param("lga", lga)
    return main if cond is None else main.where(cond)


def agreement_by_variable(
    main: DataFrame,
    revisits: DataFrame,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    lga: str | Column | None = None,
    key: str = "household_id",
    match_null_keys: bool = True,
) -> DataFrame:
    """Per compared variable: matches, pairs and agreement percentage.

    ``lga`` filters the main survey only; revisits are never filtered.  Every
    compared variable gets a row, with 0 of 0 when nothing pairs.
    """
    vars_ = compared_variables(main, revisits, variables)
    main = _filter_main(main, lga)
    products = _pair_products(main, revisits, vars_, key, [], [], match_null_keys)
    # A global aggregate always yields one row, so every variable reports.
    out = _per_variable(_sums(products, [], len(vars_)), vars_, [])
    pct = rate(F.col("matches"), F.col("pairs"))
    return out.select(
        "var_pos", "variable", "matches", "pairs",
        pct.alias("agreement_pct"), percent_text(pct).alias("agreement_text"),
    )


def agreement_overall(
    main: DataFrame,
    revisits: DataFrame,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    lga: str | Column | None = None,
    key: str = "household_id",
    match_null_keys: bool = True,
) -> DataFrame:
    """Pooled matches over pooled comparisons (pairs times variables), one row."""
    per_var = agreement_by_variable(main, revisits, variables, lga, key, match_null_keys)
    pooled = per_var.agg(
        F.coalesce(F.sum("matches"), F.lit(0)).cast("long").alias("matches"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("comparisons"),
    )
    pct = rate(F.col("matches"), F.col("comparisons"))
    return pooled.select(
        "matches", "comparisons", pct.alias("agreement_pct"), percent_text(pct).alias("agreement_text")
    )


def match_counts(
    main: DataFrame,
    revisits: DataFrame,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    lga: str | Column | None = None,
    key: str = "household_id",
) -> DataFrame:
    """Total matches, mismatches and comparisons over every pair and variable."""
    o = agreement_overall(main, revisits, variables, lga, key)
    return o.select(
        "matches", (F.col("comparisons") - F.col("matches")).alias("mismatches"), "comparisons"
    )


def passes_threshold(matches: Column, comparisons: Column, threshold: float) -> Column:
    """Exact test ``100 * matches >= threshold * comparisons`` with comparisons > 0.

    Computed on the counts, so 95.996% fails a 96% threshold.
    """
    return (comparisons > 0) & (
        matches.cast("decimal(38,0)") * F.lit(100)
        >= F.lit(threshold).cast("decimal(20,6)") * comparisons.cast("decimal(38,0)")
    )


def quality_gate(
    main: DataFrame,
    revisits: DataFrame,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    threshold: float = DEFAULT_THRESHOLD,
    lga: str | Column | None = None,
    key: str = "household_id",
) -> DataFrame:
    """Whether pooled agreement reaches ``threshold`` percent; one row."""
    o = agreement_overall(main, revisits, variables, lga, key)
    return o.select(
        "matches",
        "comparisons",
        F.lit(float(threshold)).alias("threshold"),
        passes_threshold(F.col("matches"), F.col("comparisons"), threshold).alias("passes"),
    )


def agreement_by_group(
    main: DataFrame,
    revisits: DataFrame,
    main_groups: Sequence[str] = (),
    revisit_groups: Sequence[str] = (),
    variables: Sequence[str] = DEFAULT_VARIABLES,
    key: str = "household_id",
    match_null_keys: bool = True,
) -> DataFrame:
    """Per group of main-row and revisit-row columns (e.g. the main row's LGA or
    enumerator, or the revisit day) and variable: matches and pairs.

    Only groups having pairs appear.
    """
    vars_ = compared_variables(main, revisits, variables)
    groups = list(main_groups) + list(revisit_groups)
    products = _pair_products(main, revisits, vars_, key, main_groups, revisit_groups, match_null_keys)
    sums = _sums(products, groups, len(vars_)).where(F.col("pairs") > 0)
    return _per_variable(sums, vars_, groups)


def pooled_by_group(per_variable: DataFrame, groups: Sequence[str], threshold: float) -> DataFrame:
    """Pool a per-group, per-variable table: pairs, comparisons, matches, rate, pass."""
    pooled = per_variable.groupBy(*groups).agg(
        F.first("pairs").alias("pairs"),
        F.sum("pairs").cast("long").alias("comparisons"),
        F.sum("matches").cast("long").alias("matches"),
    )
    return pooled.select(
        *groups,
        "pairs",
        "comparisons",
        "matches",
        rate(F.col("matches"), F.col("comparisons")).alias("agreement_pct"),
        passes_threshold(F.col("matches"), F.col("comparisons"), threshold).alias("passes"),
    )


def pair_visits(
    main: DataFrame,
    revisits: DataFrame,
    lga: str | Column | None = None,
    key: str = "household_id",
    match_null_keys: bool = True,
    main_columns: Sequence[str] = (),
    revisit_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per (main row, revisit row) of the same household.

    Main columns keep their names; revisit columns get a ``revisit_`` prefix.
    A household holding many rows on either side is spread over several
    tasks, the other side's rows copied to each
    (:func:`surveyqa.operators.skew.salted_join`).
    """
    main = _filter_main(main, lga)
    m = main.select(
        F.col("row_id").alias("main_row_id"), F.col(key).alias("household_id"),
        *[F.col(c) for c in main_columns],
    ).alias("m")
    r = revisits.select(
        F.col("row_id").alias("revisit_row_id"), F.col(key).alias("revisit_household_id"),
        *[F.col(c).alias(f"revisit_{c}") for c in revisit_columns],
    ).alias("r")
    pairs = salted_join(
        m, r, "household_id", "revisit_household_id", "inner", salt_from="main_row_id",
        null_safe=match_null_keys, small_salt_from="revisit_row_id",
    )
    return pairs.drop("revisit_household_id")


def compare_detail(
    main: DataFrame,
    revisits: DataFrame,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    lga: str | Column | None = None,
    key: str = "household_id",
    match_null_keys: bool = True,
    extra_main: Sequence[str] = (),
    extra_revisit: Sequence[str] = (),
) -> DataFrame:
    """One row per pair and compared variable: both answers as text, match, score.

    ``village_label`` is the main row's ``lga - village`` with empty text for
    a missing part, or ``N/A`` when those columns are absent.
    """
    vars_ = compared_variables(main, revisits, variables)
    mt, rt = column_types(main), column_types(revisits)
    has_area = "lga" in main.columns and "village" in main.columns
    main_cols = list(dict.fromkeys(vars_ + (["lga", "village"] if has_area else []) + list(extra_main)))
    rev_cols = list(dict.fromkeys(vars_ + list(extra_revisit)))
    pairs = pair_visits(main, revisits, lga, key, match_null_keys, main_cols, rev_cols)
    entries = []
    for i, v in enumerate(vars_, start=1):
        a, b = F.col(v), F.col(f"revisit_{v}")
        entries.append(
            F.struct(
                F.lit(i).alias("var_pos"),
                F.lit(v).alias("variable"),
                value_text(a, mt[v].simpleString()).alias("main_value"),
                value_text(b, rt[v].simpleString()).alias("revisit_value"),
                answers_match(a, b, mt[v], rt[v]).alias("match"),
            )
        )
    label = joined_label(["lga", "village"], " - ") if has_area else F.lit("N/A")
    out = pairs.select(
        "main_row_id", "revisit_row_id", label.alias("village_label"), "household_id",
        *[F.col(c) for c in extra_main], *[F.col(f"revisit_{c}") for c in extra_revisit],
        F.inline(F.array(*entries)),
    )
    return out.withColumn("score", score_of(F.col("match")))


def mismatched_answers(
    main: DataFrame,
    revisits: DataFrame,
    variables: Sequence[str] = DEFAULT_VARIABLES,
    key: str = "household_id",
) -> DataFrame:
    """Only the compared answers that disagree, with who asked them, for follow-up."""
    detail = compare_detail(
        main, revisits, variables, None, key,
        extra_main=["lga", "village", "enumerator_id"], extra_revisit=["checker_id"],
    )
    return detail.where(~F.col("match")).select(
        "main_row_id", "revisit_row_id", "variable", "lga", "village", "enumerator_id",
        F.col("revisit_checker_id").alias("checker_id"), "household_id", "main_value", "revisit_value",
    )


def orphan_revisits(main: DataFrame, revisits: DataFrame, key: str = "household_id") -> DataFrame:
    """Revisits whose household id matches no main-survey id (null matches null)."""
    ids = main.select(F.col(key).alias("main_key")).distinct()
    return salted_join(revisits, ids, key, "main_key", "left_anti")


def revisit_timeliness(
    main: DataFrame, revisits: DataFrame, planned_lag_hours: float = 48.0, late_after_hours: float = 72.0,
    key: str = "household_id",
) -> DataFrame:
    """Per checker: revisits, revisits of a known household, mean hours from
    the household's first interview to the revisit, and late revisits.

    The main survey is reduced to one row per household (its first
    interview) before the join, so the join key is unique on that side.
    """
    first = main.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hh")).agg(
        F.min("interviewed_at").alias("_first")
    )
    joined = salted_join(revisits, first, key, "_hh", "left", null_safe=False)
    # Lags stay whole microseconds until the end, so sums are exact and the
    # means do not depend on the order partial sums arrive in.
    lag = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("revisited_at"))
    hour = 3_600_000_000
    gap = F.abs(lag - F.lit(int(planned_lag_hours * hour)))
    return joined.groupBy("checker_id").agg(
        F.count(F.lit(1)).alias("revisits"),
        F.count(F.col("_hh")).alias("matched"),
        (F.sum(lag).cast("double") / F.count(lag) / F.lit(float(hour))).alias("mean_lag_hours"),
        F.count_if(lag > F.lit(int(late_after_hours * hour))).alias("late"),
        (F.sum(gap).cast("double") / F.count(gap) / F.lit(float(hour))).alias("mean_gap_from_plan_hours"),
    )


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether two texts are equal or one typing slip apart: a character added,
    left out or replaced, or two neighbours swapped."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                           F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & swapped)


def _with_slips(ids: DataFrame, text: str) -> DataFrame:
    """Each id under its text and under every text with one character left out.

    Two texts one slip apart share such a form; an equality join on it finds them.
    """
    c = F.col(text)
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))),
        lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return ids.withColumn("_form", F.explode(F.array_distinct(F.concat(F.array(c), shorter))))


def repair_revisit_ids(
    main: DataFrame, revisits: DataFrame, variables: Sequence[str] = DEFAULT_VARIABLES, key: str = "household_id"
) -> DataFrame:
    """Households that an unknown revisit id may stand for, with the answers that agree.

    Candidates are main-survey ids at most one typing slip away, ignoring case
    and outer white space.  ``matches`` is the most answers that one form of
    the candidate shares with the revisit; the candidates with the most are
    ``is_best``.  A revisit without candidates keeps one row without one.
    """
    vars_ = compared_variables(main, revisits, variables)
    mt, rt = column_types(main), column_types(revisits)
    shared_dir(main.sparkSession)  # checkpoints must go to the cluster's shared folder
    # The unknown ids and their candidates are few, and each is used several times.
    orphans = orphan_revisits(main, revisits.where(F.col(key).isNotNull()), key).select(
        *dict.fromkeys(["row_id", key, *vars_])).checkpoint()
    asked = _with_slips(
        orphans.select(F.col(key).alias("_asked")).distinct().withColumn("_asked_text", normalized_name("_asked")), "_asked_text")
    known = _with_slips(
        main.where(F.col(key).isNotNull()).select(F.col(key).alias("candidate_id")).distinct()
        .withColumn("_known_text", normalized_name("candidate_id")), "_known_text")
    # Known ids have many forms, of which hardly any is asked for; the others are not shuffled.
    candidates = possible_matches(known, "_form", asked, "_form").join(asked, "_form").where(
        one_slip_apart(F.col("_asked_text"), F.col("_known_text"))).select("_asked", "candidate_id").checkpoint().distinct()

    # Of a candidate's forms only the different sets of answers matter.
    answers = F.struct(*[answer_key(F.col(v), mt[v], rt[v]).alias(v) for v in vars_])
    wanted = candidates.select(F.col("candidate_id").alias("_wanted")).distinct()
    forms = possible_matches(main, key, wanted, "_wanted")
    given = salted_join(forms, wanted, key, "_wanted", "left_semi", null_safe=False).select(
        F.col(key).alias("candidate_id"), answers.alias("_given")).distinct()
    told = orphans.select(
        F.col("row_id").alias("revisit_row_id"), F.col(key).alias("household_id"),
        F.struct(*[answer_key(F.col(v), rt[v], mt[v]).alias(v) for v in vars_]).alias("_told"))
    same = sum((F.col(f"_given.{v}").eqNullSafe(F.col(f"_told.{v}")).cast("int") for v in vars_), F.lit(0))
    scored = (
        told.join(candidates, F.col("household_id") == F.col("_asked"), "left").join(given, "candidate_id", "left")
        .groupBy("revisit_row_id", "household_id", "candidate_id")
        .agg(F.max(F.when(F.col("candidate_id").isNotNull(), same).otherwise(0)).alias("matches"))
    )
    most = F.max("matches").over(Window.partitionBy("revisit_row_id"))
    return scored.select(
        "revisit_row_id", "household_id", "candidate_id", "matches",
        (F.col("candidate_id").isNotNull() & (F.col("matches") == most)).alias("is_best"))
