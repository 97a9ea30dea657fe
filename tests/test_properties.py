"""Property tests on random small tables (all values made up by the generator).

The schedule is computed by arithmetic on positions; here it is checked
against a direct simulation of the field rule — each day, each supervisor
takes the next full batch of four from the first ward (in name order) that
still has four.  Agreement is computed from answer counts; here it is
checked against counting every pair.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from surveyqa.operators import compare as C
from surveyqa.operators import deployment as Dp
from surveyqa.sources.tables import VILLAGE_FRAME

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
PLAN = Dp.TeamPlan(start_date=dt.date(2026, 3, 2), survey_days=3)

frame_rows = st.lists(
    st.tuples(st.sampled_from(["Ama", "Bo", "Cee", None]), st.sampled_from(["W1", "W2", "W3", "w1", None]),
              st.sampled_from(["v1", "v2", None]), st.sampled_from(["YES", " yes ", "NO", None])),
    min_size=0, max_size=70,
)


def simulate(rows, plan=PLAN):
    """The dealing loop, literally: returns {row_id: (day, supervisor, enumerator)}."""
    s, b = plan.sup_per_lga, plan.batch_size
    lgas = sorted({r[1] for r in rows if r[1] is not None})
    out = {}
    for rank, lga in enumerate(lgas):
        queues = defaultdict(list)
        for r in sorted(rows, key=lambda r: r[0]):
            if r[1] == lga and r[2] is not None:
                queues[r[2]].append(r[0])
        for day in range(plan.survey_days):
            for slot in range(s):
                ward = next((w for w in sorted(queues) if len(queues[w]) >= b), None)
                if ward is None:
                    continue
                batch, queues[ward] = queues[ward][:b], queues[ward][b:]
                number = rank * s + slot + 1
                sup = chr(65 + (number - 1) % 26) + str(number)
                for j, rid in enumerate(batch):
                    out[rid] = (day, sup, f"{sup}_{j + 1}")
    return out


@SETTINGS
@given(frame_rows, st.randoms(use_true_random=False))
def test_schedule_equals_the_dealing_loop(spark, rows, rnd):
    ids = rnd.sample(range(1, 10_000), len(rows))
    data = [(rid, lga, ward, "DP", v, st_) for rid, (lga, ward, v, st_) in zip(ids, rows)]
    frame = spark.createDataFrame(data, VILLAGE_FRAME)
    got = {
        r.row_id: ((r.survey_date - PLAN.start_date).days, r.supervisor, r.enumerator)
        for r in Dp.village_assignments(frame, PLAN).collect()
    }
    assert got == simulate(data)
    # Each team-day is one full batch from one ward.
    days = Counter((r.survey_date, r.supervisor, r.ward) for r in Dp.village_assignments(frame, PLAN).collect())
    assert all(n == PLAN.batch_size for n in days.values())


answers = st.lists(
    st.tuples(st.sampled_from(["H1", "H2", "h1", "", None]), st.sampled_from([1, 2, None]),
              st.sampled_from(["Yes", " yes\t", "No", " NO", None])),
    min_size=0, max_size=25,
)


@SETTINGS
@given(answers, answers)
def test_pair_free_agreement_equals_counting_pairs(spark, main_rows, rev_rows):
    main = spark.createDataFrame(
        [(i, h, p, o) for i, (h, p, o) in enumerate(main_rows)],
        "row_id long, household_id string, people long, nets_ok string",
    )
    rev = spark.createDataFrame(
        [(i, h, None if p is None else float(p), o) for i, (h, p, o) in enumerate(rev_rows)],
        "row_id long, household_id string, people double, nets_ok string",
    )

    def norm(x):
        return None if x is None else x.strip().lower()

    pairs = [(m, r) for m in main_rows for r in rev_rows if m[0] == r[0]]
    want = {
        "people": sum(m[1] == r[1] for m, r in pairs),
        "nets_ok": sum(norm(m[2]) == norm(r[2]) for m, r in pairs),
    }
    got = C.agreement_by_variable(main, rev, ["people", "nets_ok"]).collect()
    assert {r.variable: r.matches for r in got} == want
    assert {r.pairs for r in got} == {len(pairs)}
