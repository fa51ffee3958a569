"""Jobs whose answer is a law rather than a fixed table: approximate quantiles, named labels, secrets."""

import math
import os

from ticketlens.plans.protection import hashed_credentials, verify_rep_secret
from ticketlens.plans.timeline import ticket_timeline_with_rep_names
from ticketlens.sources.tables import read_table


def test_rep_names_replace_the_placeholder(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tl = ticket_timeline_with_rep_names(spark, src)
    labels = [r.label for r in tl.collect() if r.label is not None]
    assert labels and not any("<rep>" in x for x in labels)
    reps = {f"{r.repfname} {r.replname}" for r in read_table(spark, src, "support_reps").collect()}
    assert any(any(name in x for name in reps) for x in labels)


def test_verify_finds_the_rep_of_a_known_secret(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    creds, reps = read_table(spark, src, "rep_credentials"), read_table(spark, src, "support_reps")
    hashed = hashed_credentials(creds, reps).where("reppsk IS NOT NULL").orderBy("repid").first()
    # The candidate is taken from the test tables, not a real secret.
    found = {r.repid for r in verify_rep_secret(spark, src, candidate=hashed.reppw).collect()}
    assert hashed.repid in found
    assert verify_rep_secret(spark, src, candidate=hashed.reppw + " ").count() == 0
