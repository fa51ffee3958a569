"""What became of tickets and recalls, against reference SQL and plain computations; numbers drawn once."""

import datetime as dt
import os

import pytest

from ticketlens.plans import followups
from ticketlens.plans.calendar import holidays_between
from ticketlens.plans.protection import assign_confirmation_numbers, salt_support_reps
from ticketlens.sources.tables import read_table

from .oracle import assert_same

CASES = ["rep_reassignment_chains", "product_repeat_contacts", "manufacturer_recall_progress"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, dataset, name):
    src = os.path.join(data_root, dataset)
    assert_same(getattr(followups, name)(spark, src), getattr(followups, name.upper() + "_SQL"), src)


def test_working_time_is_counted_day_by_day(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tickets = {r.ticketnum: r for r in read_table(spark, src, "tickets").collect()}
    times = [t for r in tickets.values() for t in (r.opendatetime, r.closedatetime) if t]
    off = {r.date for r in holidays_between(spark, dt.date(min(times).year, 1, 1), dt.date(max(times).year, 12, 31)).collect()}
    for row in followups.ticket_working_time(spark, src).collect():
        start, end = tickets[row.ticketnum].opendatetime, tickets[row.ticketnum].closedatetime or max(times)
        total, at = 0, start
        while at < end:
            midnight = dt.datetime.combine(at.date() + dt.timedelta(1), dt.time())
            if at.weekday() < 5 and at.date() not in off:
                total += int((min(end, midnight) - at).total_seconds())
            at = midnight
        assert row.working_s == (total if end >= start else None)


def test_drawn_values_stay(spark, data_root, out_dir):
    src = os.path.join(data_root, "odd")
    for job, given, key, value in (
        (assign_confirmation_numbers, "customers", "custnum", "confirmationnum"),
        (salt_support_reps, "support_reps", "repid", "pskslt"),
    ):
        first = {r[key]: r[value] for r in job(spark, src, out_dir=out_dir).collect()}
        stored = {r[key]: r[value] for r in read_table(spark, src, given).collect()}
        assert None not in first.values() and all(first[k] == v for k, v in stored.items() if v is not None)
        assert {r[key]: r[value] for r in job(spark, src, out_dir=out_dir).collect()} == first
