"""Every report against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from conftest import assert_same, duck, tables_dir

MODULES = ["compare", "cleaning", "deployment", "tabulate", "geo", "profile"]


def _cases():
    for mod in MODULES:
        m = importlib.import_module(f"surveyqa.plans.{mod}")
        folder = Path(m.__file__).parent
        for sql in sorted(folder.glob("*.sql")):
            fn = getattr(m, f"{sql.stem}_report")
            yield pytest.param(fn, sql.read_text(), id=f"{mod}.{sql.stem}")


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report, sql", CASES)
def test_report_matches_sql(spark, folder, report, sql):
    d = tables_dir(folder)
    assert_same(report(spark, d), duck(d), sql)


# Reports whose result SQL cannot state: an estimate, and workbook decoding.
WITHOUT_SQL = {
    "approx_households_by_lga", "merge_reuploaded_workbooks",
}
