"""An audit of changes gives the verdicts of a full audit."""

import datetime as dt

from waitline import schemas
from waitline.plans.audit import audit_all
from waitline.plans.audit_changes import audit_changes

DAY = dt.date(2026, 3, 1)


def row(store, seq, wait, calls=None):
    return ("R", store, "S", f"10:{seq:02}", wait, None, calls, None, seq, DAY)


def answer(store, waits, hour=1):
    times = ", ".join(f'"10:{i:02}"' for i in range(len(waits)))
    return (store, DAY, DAY, dt.datetime(2026, 3, 2, hour), 200,
            f'{{"times": [{times}], "wait_data": {waits}}}')


def test_only_changes_are_audited(spark):
    """Stored rows and responses are made up for the test."""
    def state(rows, answers):
        return (spark.createDataFrame(rows, schemas.OBSERVATIONS),
                spark.createDataFrame(answers, schemas.RESPONSES))
    then = state(
        [row(s, i, i) for s in range(1, 8) for i in range(2)],
        [answer(s, [0, 1]) for s in range(1, 7)])
    first = audit_changes(*then)
    assert {(r.changed, r.previous_verdict, r.verdict)
            for r in first.changes.collect()} == {("both", None, "pass")}

    rows = [row(s, i, i) for s in (1, 3, 5, 7) for i in range(2)]
    rows += [row(2, 0, 0), row(2, 1, 9),                 # a value differs
             row(4, 0, 0), row(4, 1, 1), row(4, 1, 1),   # a row twice
             row(8, 0, 0)]                               # new; 6 is gone
    answers = [answer(s, [0, 1]) for s in range(1, 7)]
    answers += [answer(1, [0, 1], hour=5),               # the same again
                answer(3, [0, 7], hour=5),               # revised
                answer(5, [3, 3], hour=0),               # older, so hidden
                answer(7, [0, 1]), answer(8, [0])]
    now = state(rows, answers)
    second = audit_changes(*now, first)
    assert {tuple(r)[1:] for r in second.changes.collect()} == {
        (2, "stored", "pass", "value_mismatch"),
        (3, "source", "pass", "value_mismatch"),
        (4, "stored", "pass", "length_mismatch"),
        (7, "source", None, "pass"), (8, "both", None, "pass")}
    full = sorted(map(str, audit_all(*now).collect()))
    assert sorted(map(str, second.verdicts.select(
        audit_all(*now).columns).collect())) == full
    assert audit_changes(*now, second).changes.isEmpty()


def test_values_that_swap_columns_are_a_change(spark):
    # Stored rows made up for the test.
    answers = spark.createDataFrame([answer(1, [None])], schemas.RESPONSES)
    one, two = (spark.createDataFrame([row(1, 0, *v)], schemas.OBSERVATIONS)
                for v in ((None, 5.0), (5, None)))
    found = audit_changes(two, answers, audit_changes(one, answers))
    assert [r.changed for r in found.changes.collect()] == ["stored"]
