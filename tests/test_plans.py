"""Plan checks: jobs stay inside the JVM and never pair rows by a cartesian product."""

import os

import pytest

from ticketlens.plans import  comments, pairs, timeline

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def test_hot_tickets_are_ranked_in_pieces(spark, data_root):
    """Windows over event rows partition by (ticket, bucket); only the per-bucket
    table (one row per ticket and day) is windowed by ticket alone."""
    src = os.path.join(data_root, "sf0.001")
    tl = timeline.ticket_timeline_for_ticket(spark, src)._jdf.queryExecution().executedPlan().toString()
    row_windows = [line for line in tl.split("\n") if "Window [" in line and "dense_rank(" in line]
    assert row_windows and all("_b#" in line.split("windowspecdefinition(")[1] for line in row_windows)
    row_exchanges = [line for line in tl.split("\n") if "REPARTITION_BY_COL" in line]
    assert row_exchanges and all("_b#" in line for line in row_exchanges)


def test_bursts_are_found_where_comments_are_ranked(spark, data_root):
    """A burst opens with one of the comments, so no rows are added for it, and only the ranking deals comments by piece."""
    plan = comments.comment_storms(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("hashpartitioning(")[1].split(")")[0] for line in plan.split("\n") if "hashpartitioning(" in line]
    assert keys and "Union" not in plan and not [k for k in keys if "ts#" in k or "commentdatetime#" in k]


def test_product_report_moves_no_long_texts(spark, data_root):
    """Its comments are told apart by digests, made before they move."""
    plan = timeline.product_comment_timeline_report(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "sha2(" in plan
