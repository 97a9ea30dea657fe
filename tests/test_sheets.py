"""Planning and comparing from workbooks of declared layouts.

All names, ids and answers in these workbooks are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile

import pytest

from surveyqa.operators.compare import revisited_rows
from surveyqa.operators.deployment import FrameError

FILES = "upload_id long, file_name string, content binary"
FRAME = ["Village", "LGA", "Ward", "REVISIT STATUS", "Distribution point"]  # not in the declared order


def village(name, lga="North", status=None):
    return [name, lga, "W1", status, "D"]


PLAIN = ('<row r="2" spans="1:3"><c r="A2" s="1" t="str"><v>a &lt;&#66;&amp;</v></c><c r="C2"><v>2.5</v></c></row>'
         '<row><c t="inlineStr"><is><t xml:space="preserve"> x\r\n</t></is></c><c/><c t="b"><v>1</v></c></row>')
PLAIN_CELLS = [(2, {0: "a <B&", 2: 2.5}), (3, {0: " x\n", 2: True})]


def test_only_revisited_households_can_pair(spark):
    main = spark.createDataFrame([(1, "H1"), (2, "H2"), (3, "H1"), (4, None)], "row_id long, household_id string")
    again = spark.createDataFrame([(1, "H1"), (2, "H1"), (3, None)], "row_id long, household_id string")
    assert sorted(r.row_id for r in revisited_rows(main, again).collect()) == [1, 3, 4]
