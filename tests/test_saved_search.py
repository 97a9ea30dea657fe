"""Saved searches: JSON trees against hand-built conditions, and their errors.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from surveyqa.functions.predicates import Condition, Group
from surveyqa.functions.saved_search import parse_search

SCHEMA = "id int, people long, share double, answer string, day date, at timestamp_ntz, ok boolean"
NOON = dt.datetime(2026, 3, 4, 12)


@pytest.fixture(scope="module")
def forms(spark):
    return spark.createDataFrame([
        (1, 3, 0.5, "Yes", NOON.date(), NOON, True),
        (2, 9, 1.5, " yes", NOON.date(), NOON - dt.timedelta(days=1), False),
        (3, None, None, None, None, None, None),
        (4, 8, 2.0, "", dt.date(2026, 1, 1), NOON + dt.timedelta(hours=1), True),
        (5, 1, -1.0, "No, moved", dt.date(2026, 5, 1), NOON, False),
    ], SCHEMA)


def _ids(df):
    return sorted(r.id for r in df.collect())


def _found(forms, *criteria, logic="AND"):
    saved = json.dumps({"logic": logic, "criteria": list(criteria)})
    return _ids(forms.where(parse_search(saved, forms.schema).to_column()))


def _is(column, condition, *value):
    return {"data": column, "condition": condition, "value": list(value)}


def test_nested_search_equals_the_hand_built_one(forms):
    saved = {"logic": "OR", "criteria": [
        _is("people", "!between", "1", "8"),
        {"logic": "AND", "criteria": [_is("answer", "contains", "YES"), _is("share", "<", "1")]}]}
    built = Group((
        Condition("people", "between", (1, 8), negate=True),
        Group((Condition("answer", "contains", "yes", ignore_case=True), Condition("share", "lt", 1.0)))), "or")
    got = _ids(forms.where(parse_search(json.dumps(saved), forms.schema).to_column()))
    assert got == _ids(forms.where(built.to_column())) == [1, 2, 3]


@pytest.mark.parametrize("criterion, want", [
    (_is("people", "=", "8"), [4]),
    (_is("people", "!=", "8"), [1, 2, 3, 5]),
    (_is("people", ">", "2.5"), [1, 2, 4]),
    (_is("answer", "null"), [3, 4]),
    (_is("answer", "!null"), [1, 2, 5]),
    (_is("answer", "starts", "NO"), [5]),
    (_is("answer", "!ends", "yes"), [3, 4, 5]),
    (_is("day", "=", "2026-03-04"), [1, 2]),
    (_is("at", ">=", "2026-03-04 12:00:00"), [1, 4, 5]),
    (_is("ok", "=", "true"), [1, 4]),
])
def test_each_condition_takes_the_type_of_its_column(forms, criterion, want):
    assert _found(forms, criterion) == want


def test_unfinished_parts_count_for_nothing(forms):
    everything = [1, 2, 3, 4, 5]
    assert _ids(forms.where(parse_search("{}", forms.schema).to_column())) == everything
    assert _found(forms) == everything
    unfinished = ({"data": "people"}, {"logic": "AND", "criteria": []})
    assert _found(forms, *unfinished, _is("people", "=", "1"), logic="OR") == [5]


@pytest.mark.parametrize("criteria, message", [
    ([_is("peple", "=", "1"), {"logic": "OR", "criteria": [_is("lgas", "null")]}], "lgas, peple"),
    ([_is("people", "about", "1")], "'about' on column people"),
    ([_is("people", "=", "many")], "'many' does not fit column people"),
    ([_is("day", "<", "soon")], "'soon' does not fit column day"),
    ([_is("people", "between", "1")], "needs 2 value"),
])
def test_errors_name_what_is_wrong(forms, criteria, message):
    with pytest.raises(ValueError, match=message):
        _found(forms, *criteria)
