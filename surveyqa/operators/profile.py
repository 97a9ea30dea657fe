"""Column profiles and storage narrowing.

Profiles take one aggregation for counts and ranges, and one for distinct
values: every column is unpivoted to ``(column, value)`` and deduplicated
with map-side partial aggregation, so low-cardinality columns collapse
before the shuffle.  Text is replaced by its SHA-256 digest before
deduplication, so a column of free text shuffles 64 characters per distinct
value, however long the text.  Integers are gathered as bits of 64-bit words
instead: a column of consecutive ids shuffles one row for 64 values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyqa.functions.text import plain_number_text

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)

_TYPE_NAMES = {
    "bigint": "BIGINT", "int": "INT", "smallint": "SMALLINT", "tinyint": "TINYINT",
    "double": "DOUBLE", "float": "FLOAT", "string": "STRING", "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP_NTZ", "timestamp": "TIMESTAMP", "date": "DATE", "binary": "BINARY",
}


def type_name(t: T.DataType) -> str:
    s = t.simpleString()
    return _TYPE_NAMES.get(s, s.upper())


def kind_of(t: T.DataType) -> str:
    if isinstance(t, _INTEGRAL + _FLOATING):
        return "numeric"
    if isinstance(t, T.StringType):
        return "categorical"
    return "other"


def _as_text(c: Column, t: T.DataType) -> Column:
    if isinstance(t, _FLOATING):
        return plain_number_text(c)
    return c.cast("string")


def _distinct_token(c: Column, t: T.DataType) -> Column:
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.sha2(c, 256)
    if isinstance(t, _FLOATING):
        # Fold -0.0 into 0.0 so equal numbers give one token.
        return (c.cast("double") + F.lit(0.0)).cast("string")
    return c.cast("string")


def _distinct_integers(df: DataFrame, columns: list[tuple[int, str]]) -> DataFrame:
    """Exact ``idx, distinct`` of integer columns, from one bit per value in words of 64."""
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("idx"), F.col(f"`{name}`").cast("long").alias("v")) for i, name in columns
    ]))).where(F.col("v").isNotNull())
    # Shifting 1 by a long's lowest six bits sets the value's own bit.
    bit = F.expr("shiftleft(1L, cast(v & 63 as int))")
    words = values.groupBy("idx", F.shiftright("v", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("idx").agg(F.sum(F.bit_count("bits")).alias("distinct"))


def _fits_int(nn: Column, lo: Column, hi: Column) -> Column:
    return (nn > 0) & (lo > F.lit(INT32_MIN)) & (hi < F.lit(INT32_MAX))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: kind, non-null and distinct counts, distinct ratio,
    smallest and largest value as text, whether it fits 32-bit integers, and
    whether it is low-cardinality text (distinct ratio under 0.5)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"nn{i}"))
        if kind_of(f.dataType) != "other":
            aggs.append(F.min(c).alias(f"lo{i}"))
            aggs.append(F.max(c).alias(f"hi{i}"))
    stats = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        kind = kind_of(f.dataType)
        has_range = kind != "other"
        lo = F.col(f"lo{i}") if has_range else F.lit(None)
        hi = F.col(f"hi{i}") if has_range else F.lit(None)
        fits = _fits_int(F.col(f"nn{i}"), lo, hi) if isinstance(f.dataType, _INTEGRAL) else F.lit(False)
        entries.append(
            F.struct(
                F.lit(i).alias("idx"),
                F.lit(f.name).alias("column_name"),
                F.lit(kind).alias("kind"),
                F.col(f"nn{i}").alias("non_null"),
                (_as_text(lo, f.dataType) if has_range else F.lit(None).cast("string")).alias("min_value"),
                (_as_text(hi, f.dataType) if has_range else F.lit(None).cast("string")).alias("max_value"),
                fits.alias("fits_int"),
            )
        )
    per_column = stats.select("_rows", F.inline(F.array(*entries)))

    integers = [(i, f.name) for i, f in enumerate(fields) if isinstance(f.dataType, _INTEGRAL)]
    tokens = [
        F.struct(F.lit(i).alias("idx"), _distinct_token(F.col(f"`{f.name}`"), f.dataType).alias("v"))
        for i, f in enumerate(fields) if not isinstance(f.dataType, _INTEGRAL)
    ]
    counts = [_distinct_integers(df, integers)] if integers else []
    if tokens:
        values = df.select(F.inline(F.array(*tokens))).where(F.col("v").isNotNull())
        counts.append(values.distinct().groupBy("idx").agg(F.count(F.lit(1)).alias("distinct")))
    distinct = reduce(DataFrame.unionAll, counts)

    out = per_column.join(distinct, "idx", "left").withColumn(
        "distinct", F.coalesce(F.col("distinct"), F.lit(0)).cast("long")
    )
    ratio = F.try_divide(F.col("distinct").cast("double"), F.col("_rows").cast("double"))
    return out.select(
        "idx", "column_name", "kind", "non_null", "distinct",
        ratio.alias("distinct_ratio"), "min_value", "max_value", "fits_int",
        ((F.col("kind") == "categorical") & F.coalesce(ratio < 0.5, F.lit(False))).alias("low_cardinality"),
    )


def narrowing_plan(df: DataFrame, floats: bool = False) -> DataFrame:
    """One row per column with its type before and after narrowing.

    A 64-bit integer column becomes 32-bit when it has values and its range
    lies strictly inside the 32-bit range; floating columns narrow only when
    ``floats`` is set; other columns keep their type.
    """
    fields = df.schema.fields
    aggs = [F.lit(1).alias("_one")]
    for i, f in enumerate(fields):
        if isinstance(f.dataType, T.LongType):
            c = F.col(f"`{f.name}`")
            aggs += [F.count(c).alias(f"nn{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        before = type_name(f.dataType)
        if isinstance(f.dataType, T.LongType):
            after = F.when(_fits_int(F.col(f"nn{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")), F.lit("INT")).otherwise(
                F.lit(before)
            )
        elif floats and isinstance(f.dataType, T.DoubleType):
            after = F.lit("FLOAT")
        else:
            after = F.lit(before)
        entries.append(
            F.struct(F.lit(i).alias("idx"), F.lit(f.name).alias("column_name"), F.lit(before).alias("from_type"),
                     after.alias("to_type"))
        )
    return stats.select(F.inline(F.array(*entries)))


def narrow_types(df: DataFrame, floats: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cast columns to the narrowed types; returns (narrowed table, plan).

    The plan is one small row per column, brought to the Spark driver to fix the
    output schema.
    """
    plan = narrowing_plan(df, floats)
    rows = plan.collect()
    target = {r["column_name"]: r["to_type"] for r in rows}
    casts = {"INT": "int", "FLOAT": "float"}
    cols = [
        F.col(f"`{f.name}`").cast(casts[target[f.name]]).alias(f.name)
        if target[f.name] != type_name(f.dataType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    # The collected rows are the plan: computing it again would scan the table twice.
    return df.select(*cols), df.sparkSession.createDataFrame(rows, plan.schema)
