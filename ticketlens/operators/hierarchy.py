"""Climbing a tree stored as an adjacency list.

``expand_paths`` gives every non-root node its climb toward the root: the
node itself, its parent, its grandparent, ... each with the partial path of
names built so far. The climbs are found by *pointer doubling*: every node
keeps the chain of (id, name) it has climbed so far and the id where the
chain continues; one round appends to each unfinished chain the chain of the
node it continues at. Chain lengths double per round, so a tree of depth D
needs about log2(D) rounds - each one shuffle join - instead of D. Every
round is checkpointed to the reliable checkpoint folder, which bounds the
plan size and the recomputation after a lost executor, and the loop ends
when no chain is unfinished.

A climb stops after reaching a root, at a missing parent (an orphan), or just
before an ancestor already on the climb (a cycle). Because each node has one
parent, a climb that meets an ancestor twice only repeats from then on, so
removing repeated ids from the doubled chain cuts it exactly there. Nodes
whose climb ended in a cycle are reported separately.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage

# Chain ends: the climb reached a root, found no parent row, or met a cycle.
ROOT, ORPHAN, CYCLE = "root", "orphan", "cycle"


@dataclass
class Expansion:
    """Result of ``expand_paths``.

    ``paths``: node_id, level, ancestor_id, path, is_full (the ancestor is a root).
    ``cycles``: node_id of every node whose climb met an ancestor twice.
    ``full``: node_id, path, depth of every node whose climb reached a root; a root is its own path at depth 1.
    """

    paths: DataFrame
    cycles: DataFrame
    full: DataFrame


def is_root_parent(parent: Column) -> Column:
    """A parent reference that marks a root: NULL or empty."""
    return parent.isNull() | (parent == F.lit(""))


def expand_paths(
    nodes: DataFrame,
    id_col: str = "filedirid",
    name_col: str = "filedirname",
    parent_col: str = "parentdir",
    sep: str = "/",
    max_rounds: int = 64,
) -> Expansion:
    """Emit, for every non-root node and every ancestor on its climb, the partial path.

    Level 1 is the node itself (path = its name); level k+1 prepends the name
    of the parent of level k's ancestor. ``max_rounds`` bounds the doubling
    rounds (2**64 levels), a guard against malformed input only. Every round
    is checkpointed, so a lost executor recomputes at most one round.
    """
    n = nodes.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("node_id"), F.col(name_col).alias("_name"), F.col(parent_col).alias("_parent")
    )
    state = n.select(
        "node_id",
        F.array(F.struct(F.col("node_id").alias("id"), F.col("_name").alias("name"))).alias("chain"),
        F.col("_parent").alias("next_id"),
        F.when(is_root_parent(F.col("_parent")), F.lit(ROOT)).alias("status"),
        is_root_parent(F.col("_parent")).alias("is_root"),
    )
    state = cut_lineage(state)
    rounds = 0
    while not state.where(F.col("status").isNull()).isEmpty():
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError("tree climb did not finish")
        state = cut_lineage(_double(state))

    chain = F.col("chain")
    paths = state.where(~F.col("is_root")).select(
        "node_id", "status", "chain", F.posexplode("chain").alias("pos", "anc")
    ).select(
        "node_id",
        (F.col("pos") + 1).cast("int").alias("level"),
        F.col("anc")["id"].alias("ancestor_id"),
        F.array_join(
            F.reverse(F.transform(F.slice(chain, 1, F.col("pos") + 1), lambda x: x["name"])), sep
        ).alias("path"),
        ((F.col("status") == F.lit(ROOT)) & (F.col("pos") + 1 == F.size(chain))).alias("is_full"),
    )
    cycles = state.where(F.col("status") == F.lit(CYCLE)).select("node_id")
    names = F.array_join(F.reverse(F.transform(chain, lambda x: x["name"])), sep)
    full = state.where(F.col("status") == F.lit(ROOT)).select("node_id", names.alias("path"), F.size(chain).alias("depth"))
    return Expansion(paths=paths, cycles=cycles, full=full)


def _double(state: DataFrame) -> DataFrame:
    """One doubling round: append to each unfinished chain the chain of the node it continues at."""
    done = state.where(F.col("status").isNotNull())
    active = state.where(F.col("status").isNull())
    target = state.select(
        F.col("node_id").alias("_tid"),
        F.col("chain").alias("_tchain"),
        F.col("next_id").alias("_tnext"),
        F.col("status").alias("_tstatus"),
    )
    j = active.join(target, F.col("next_id") == F.col("_tid"), "left")
    grown = F.array_distinct(F.concat(F.col("chain"), F.col("_tchain")))
    cycled = F.size(grown) < F.size(F.col("chain")) + F.size(F.col("_tchain"))
    missing = F.col("_tid").isNull()
    stepped = j.select(
        "node_id",
        F.when(missing, F.col("chain")).otherwise(grown).alias("chain"),
        F.when(missing | cycled, F.col("next_id")).otherwise(F.col("_tnext")).alias("next_id"),
        F.when(missing, F.lit(ORPHAN)).when(cycled, F.lit(CYCLE)).otherwise(F.col("_tstatus")).alias("status"),
        "is_root",
    )
    # A union keeps the partitions of both inputs; merging them back (no shuffle)
    # keeps the partition count from doubling every round. It never falls below that of the last round.
    parts = max(int(state.sparkSession.conf.get("spark.sql.shuffle.partitions")), state.rdd.getNumPartitions())
    return done.unionByName(stepped).coalesce(parts)


def full_paths(expansion: Expansion) -> DataFrame:
    """node_id, path and depth of every root and of every node whose climb reached one."""
    return expansion.full
