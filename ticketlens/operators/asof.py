"""The state that held at each event: an as-of join that splits hot groups over time.

Events and state changes of a group meet in pieces of time, each a window partition of its own. The
last state of earlier pieces reaches later ones through a small table with one row per group and
piece, so a group with very many events is spread over as many tasks as it has pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import time_bucket


def state_at(
    events: DataFrame, states: DataFrame | Column, by: str, ts: str, order: list[str], name: str = "state", seconds: int = 3600, piece: str | None = None
) -> DataFrame:
    """``events`` with the last row of ``states`` of the same ``by`` whose ``ts`` is not after the event's.

    States of one time follow in ``order``, columns of ``states``. The state comes as a struct of its
    columns, NULL before the first one. Events and states without a time or a ``by`` must be left out before.

    Where events themselves bring the states, ``states`` is a column of ``events``: the state that a row
    brings, or NULL. It comes as it is, and no rows are added. Pieces are ``seconds`` long, or those of the
    column ``piece`` of ``events``, which never falls as ``ts`` rises; events partitioned by both then stay in place.
    """
    at = F.struct(F.col(ts), *order)
    if isinstance(states, Column):
        both = events.withColumns({"_state": states, "_event": F.lit(True)}).withColumn("_at", F.when(F.col("_state").isNotNull(), at))
    else:
        changes = states.select(by, ts, F.struct(*states.columns).alias("_state"), at.alias("_at"), F.lit(False).alias("_event"))
        both = events.withColumn("_event", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    if piece is None:
        both, piece = both.withColumn("_piece", time_bucket(ts, seconds)), "_piece"

    so_far = Window.partitionBy(by, piece).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = both.withColumn("_held", F.max_by("_state", "_at").over(so_far))
    pieces = both.groupBy(by, piece).agg(F.max_by("_state", "_at").alias("_last"))
    earlier = Window.partitionBy(by).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(by, piece, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = held.where("_event").join(pieces, [by, piece])
    return found.select(*events.columns, F.coalesce("_held", "_before").alias(name))
