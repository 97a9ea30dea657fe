"""Helpers shared by the jobs that read a folder of survey tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Busiest:
    """The type of ``BUSIEST``, which asks for the busiest LGA instead of naming one."""


BUSIEST = Busiest()


def busiest(df: DataFrame, column: str = "lga") -> Column:
    """The most frequent non-null value of ``column`` (ties: lowest by code point).

    Returned as a scalar subquery, so it is computed by Spark inside the
    query that uses it; reports "for one LGA" default to the busiest one.
    """
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
        .select(column)
        .limit(1)
    )
    return top.scalar()


def read_sql(package_file: str, name: str) -> str:
    """Text of the reference SQL ``name.sql`` kept beside a job module."""
    return (Path(package_file).parent / f"{name}.sql").read_text()
