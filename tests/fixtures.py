"""Small hand-made tables with worked answers (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from surveyqa.sources.tables import REVISITS, SUBMISSIONS, VILLAGE_FRAME


def frame(spark: SparkSession):
    rows = [
        (1, "North", "W2", "D", "p", "NO"),
        (2, "North", "W2", "D", "q", "YES"),
        (3, "North", "W2", "D", "p", "yes"),
        (4, "North", "W2", "D", "r", None),
        (5, "North", "W1", "D", "a", " yes "),
        (6, "North", "W1", "D", "b", "NO"),
        (7, "North", "W1", "D", "c", "NO"),
        (8, "North", "W1", "D", "d", "NO"),
        (9, "North", "W1", "D", "e", "NO"),
        (10, "North", "W1", "D", "f", "NO"),
        (11, "North", "W1", "D", "g", "NO"),
        (12, "North", "W1", "D", "h", "NO"),
        (13, "North", "W1", "D", "i", "YES"),
        (14, "North", None, "D", "j", "YES"),
        (15, "East", "W1", "D", "a", "NO"),
    ]
    return spark.createDataFrame(rows, VILLAGE_FRAME)


def submissions(spark: SparkSession):
    short = [
        (1, "H2", "North", "a", 4, "Yes", "yes", "yes", "yes"),
        (2, "H1", "East", "b", 5, "No", "YES", "no_but_will_return", "Yes"),
        (3, "H2", "East", None, 4, "No", "yes", "no", "yes"),
        (4, "H3", "North", "a", None, "Yes", "yes", "yes", None),
        (5, "H3", "North", "a", 6, None, "no", "yes", "yes"),
        (6, None, "North", "c", 2, "Yes", "yes", "yes", "yes_verbal"),
        (7, None, "East", "b", 3, "No", "yes", "yes", "no"),
        (8, "H4", None, "d", 1, None, "yes", "yes", "yes"),
    ]
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 9, 0)
    rows = [
        (rid, f"uuid-{rid}", hh, lga, None, village, "C3_1", t, t, found, present, consent,
         people, None, None, None, nets_ok, None, None, None, None)
        for rid, hh, lga, village, people, nets_ok, found, present, consent in short
    ]
    return spark.createDataFrame(rows, SUBMISSIONS)


def revisits(spark: SparkSession):
    import datetime as dt

    t = dt.datetime(2026, 3, 4, 9, 0)
    short = [
        (1, "H1", 5, " no\t"),
        (2, "H2", 4, "YES"),
        (3, "H3", None, "Yes"),
        (4, None, 2, "Yes"),
        (5, "H9", 7, "No"),
    ]
    rows = [(rid, hh, people, None, None, None, ok, "C3", t) for rid, hh, people, ok in short]
    return spark.createDataFrame(rows, REVISITS)
