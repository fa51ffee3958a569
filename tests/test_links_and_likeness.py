"""Groups of linked numbers, states over time, alike texts and stored keys, against plain computations."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticketlens.operators.asof import state_at
from ticketlens.operators.components import connected_components
from ticketlens.plans import protection, usage
from ticketlens.plans.complaints import complaint_number_groups
from ticketlens.plans.timeline import ticket_activity_timeline, ticket_timeline_for_ticket
from ticketlens.sources.files import export_csv, read_export
from ticketlens.sources.tables import read_table


def plain_components(links):
    """Least node in reach of every linked node."""
    near = defaultdict(set)
    for a, b in links:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


def test_components_of_chains_hubs_and_loose_ends(spark):
    draw = random.Random(2)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    order = draw.sample(range(200), 200)
    shuffled = [(f"s{a:03}", f"s{b:03}") for a, b in zip(order, order[1:])]
    hub = [("hub", f"h{i}") for i in range(300)]
    links = chain + shuffled + hub + [(f"r{draw.randrange(90)}", f"r{draw.randrange(90)}") for _ in range(60)] + [("x", None), ("y", "y"), ("é", "z"), ("é", "z")]
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.node: r.component for r in got} == plain_components(links) and len(got) == len({r.node for r in got})
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_number_groups_match_a_search(spark, data_root, dataset):
    src = os.path.join(data_root, dataset)
    rows = [
        (r.ticket_id, *[None if v.strip() == "" or v.lower() == "none" else v for v in (r.caller_id_number, r.advertiser_business_number)])
        for r in read_table(spark, src, "complaints_import").collect()
    ]
    group = {n: n for _, a, b in rows for n in (a, b) if n} | plain_components([(a, b) for _, a, b in rows])
    tickets, numbers = defaultdict(set), defaultdict(set)
    for ticket, a, b in rows:
        for n in filter(None, (a, b)):
            tickets[group[n]].add(ticket)
            numbers[group[n]].add(n)
    want = {(n, g, len(numbers[g]), len(tickets[g])) for n, g in group.items()}
    got = complaint_number_groups(spark, src).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_states_carry_over_pieces_of_time(spark):
    draw, start = random.Random(4), dt.datetime(2024, 1, 1)
    states = [(draw.choice("ab"), start + dt.timedelta(minutes=draw.randrange(3000)), i, draw.choice([None, "x", "y"])) for i in range(40)]
    events = [(draw.choice("abc"), start + dt.timedelta(minutes=draw.randrange(-60, 3100)), i) for i in range(400)]
    got = state_at(
        spark.createDataFrame(events, "g string, ts timestamp_ntz, event int"), spark.createDataFrame(states, "g string, ts timestamp_ntz, n int, v string"), "g", "ts", ["n"]
    )
    want = {e: max(((s[1], s[2], s[3]) for s in states if s[0] == g and s[1] <= ts), key=lambda s: s[:2], default=None) for g, ts, e in events}
    assert {r.event: r.state and (r.state.ts, r.state.n, r.state.v) for r in got.collect()} == want


def test_events_that_bring_states(spark):
    """The state that events bring holds from their time on, also over pieces without one."""
    rows = [("a", i // 2, i // 6, i in (3, 4, 20) or None) for i in range(40)] + [("b", 1, 0, None)]
    events = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "g string, ts int, piece int, brings boolean, event int")
    got = {r.event: r.since for r in state_at(events, F.when(F.col("brings"), F.col("ts")), "g", "ts", [], "since", piece="piece").collect()}
    assert got == {i: max((s[1] for s in rows if s[3] and s[0] == g and s[1] <= ts), default=None) for i, (g, ts, _, _) in enumerate(rows)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def most_rows(node):
    """The most rows that any part of an executed plan has put out."""
    own = node.metrics().get("numOutputRows")
    below = [node.children().apply(i) for i in range(node.children().size())]
    below += [getattr(node, part)() for kind, part in (("AdaptiveSparkPlan", "executedPlan"), ("QueryStage", "plan")) if kind in node.getClass().getSimpleName()]
    return max([own.get().value() if own.isDefined() else 0, *map(most_rows, below)])


def test_overlap_of_a_period_comes_from_its_months(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    summary = usage.monthly_customers(usage.Tables(spark, src))
    got = {(r.prodcode_a, r.prodcode_b): (r.n_shared, r.n_either) for r in usage.shared_customers(summary, dt.date(2021, 3, 1), dt.date(2021, 8, 31)).collect()}
    tickets = {r.ticketnum: r.custnum for r in read_table(spark, src, "tickets").collect() if dt.date(2021, 3, 1) <= r.opendatetime.date() <= dt.date(2021, 8, 31)}
    known, users = {r.prodcode for r in read_table(spark, src, "products").collect()}, defaultdict(set)
    for r in read_table(spark, src, "ticket_products").collect():
        if r.prodcode in known and r.ticketnum in tickets:
            users[r.prodcode].add(tickets[r.ticketnum])
    assert got == {(a, b): (len(users[a] & users[b]), len(users[a] | users[b])) for a in users for b in users if a < b}


def test_rotated_keys_open_the_same_emails(spark, data_root, out_dir):
    # made-up customers; the last email was encrypted under another number and cannot be opened
    rows = [(1, "A", None, "a@x.org", "1", "123"), (2, "B", None, None, None, "5"), (3, "C", None, "c@x.org", "3", None), (4, "D", None, "d@x.org", "4", "9")]
    plain = spark.createDataFrame(rows, "custnum long, custname string, companycontact string, contactemail string, contactphone string, confirmationnum string")
    encrypted = protection.encrypt_columns(plain, protection.CONTACT_KEYS).withColumn("confirmationnum", F.when(F.col("custnum") == 4, "8").otherwise(F.col("confirmationnum")))
    path = os.path.join(out_dir, "customers")
    protection.rebuild_table(encrypted, path)
    before = {r.custnum: r for r in spark.read.parquet(path).collect()}
    rotated = protection.rotate_contact_keys_of(spark.read.parquet(path), path)
    after = {r.custnum: r for r in rotated.collect()}
    assert protection.decrypt_customer_contacts_from(rotated).where("contactemail = 'a@x.org'").count() == 1
    assert after[4] == before[4] and after[2].contactemail is None
    assert all(after[i].confirmationnum.isdigit() and after[i].contactphone == before[i].contactphone for i in (1, 2, 3))
    assert after[1].confirmationnum != "123" and after[1].contactemail != before[1].contactemail


def test_draws_survive_a_run_that_fails(spark, out_dir):
    path = os.path.join(out_dir, "t")
    df = spark.createDataFrame([(1, None), (2, "own")], "k long, v string")
    first = {r.k: r.v for r in protection.fill_once(df, "k", "v", protection.random_salt(), path).collect()}
    with pytest.raises(Exception):
        protection.fill_once(df.withColumn("k", F.when(F.col("k") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("k"))), "k", "v", protection.random_salt(), path).collect()
    more = df.unionByName(spark.createDataFrame([(3, None)], df.schema))
    again = {r.k: r.v for r in protection.fill_once(more, "k", "v", protection.random_salt(), path).collect()}
    assert {k: again[k] for k in first} == first and first[2] == "own" and len(again[3]) == 32


def test_exported_nulls_and_empty_texts_differ(spark, out_dir):
    rows = [("", 1), (None, 2), ("\\N", 3), ("\\\\N", None), ('a;"b"\nc', 5), (" ", 6)]
    df = spark.createDataFrame(rows, "name string, n long")
    path = export_csv(df, out_dir, "names", dt.datetime(2024, 1, 2))
    assert sorted(map(tuple, read_export(spark, path, df.schema).collect()), key=str) == sorted(rows, key=str)


def test_a_timeline_in_total_hours(spark, data_root, out_dir):
    src = os.path.join(data_root, "sf0.001")
    rows = ticket_activity_timeline(spark, src, out_dir=out_dir, style="hours").where("elapsed_total_s > 86400").collect()
    assert rows
    for r in rows:
        s = r.elapsed_total_s
        assert r.elapsed_total == f"{s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}"
    one = ticket_timeline_for_ticket(spark, src, ticketnum=rows[0].ticketnum, style="hours").collect()
    assert rows[0] in one
    assert ticket_timeline_for_ticket(spark, src, ticketnum=-1).count() == 0
