"""Graph jobs over edge tables: chain roots, reachability, cycles and connected components.

All run as a short sequence of joins. Each round is cut from its lineage
(written to the shared checkpoint folder) so plans stay small and a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage

MAX_ROUNDS = 60
#: Steps and passes in which ``cycle_groups`` looks for cycles.
CYCLE_STEPS, CYCLE_PASSES = 16, 8


def chain_roots(edges: DataFrame) -> DataFrame:
    """For each node, the root reached by following ``parent`` and the number of steps.

    ``edges`` has one row per node: (node, parent). A chain stops at a node
    whose parent is NULL or not a node; that node is the root (depth 0 for
    itself). Nodes whose chain enters a cycle get NULL root and depth.

    Pointer jumping: every round a node's pointer jumps to its pointer's
    pointer, doubling the distance covered, so ceil(log2(n)) + 1 rounds
    resolve every chain; nodes still unresolved after that are in or behind
    a cycle.
    """
    nodes = edges.select("node").distinct()
    known = nodes.select(F.col("node").alias("_p"))
    linked = edges.join(known, F.col("parent") == F.col("_p"), "left")
    state = cut_lineage(linked.select(
        "node",
        F.when(F.col("_p").isNull(), F.col("node")).otherwise(F.col("_p")).alias("ptr"),
        F.when(F.col("_p").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("depth"),
        F.col("_p").isNull().alias("done"),
    ))
    total = state.count()
    rounds = math.ceil(math.log2(max(total, 2))) + 2
    for _ in range(rounds):
        open_rows = state.where(~F.col("done"))
        if open_rows.limit(1).count() == 0:
            break
        target = state.select(
            F.col("node").alias("_t"), F.col("ptr").alias("_tptr"),
            F.col("depth").alias("_tdepth"), F.col("done").alias("_tdone"),
        )
        stepped = open_rows.join(target, F.col("ptr") == F.col("_t")).select(
            "node",
            F.col("_tptr").alias("ptr"),
            (F.col("depth") + F.col("_tdepth")).alias("depth"),
            F.col("_tdone").alias("done"),
        )
        state = cut_lineage(state.where(F.col("done")).unionByName(stepped))
    return state.select(
        "node",
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
    )


def reachable(edges: DataFrame) -> DataFrame:
    """Transitive closure of ``edges`` (src, dst): every (src, dst) pair with a path.

    Path lengths double each round. Every shortest path of more than 2**k steps, and up to
    twice that, begins with a part of exactly 2**k steps; such parts were found in the round
    before, so only its pairs are extended, by all that is known. A nesting of n levels
    takes about log2(n) rounds. Cycles end the search naturally.
    """
    closure = frontier = cut_lineage(edges.select("src", "dst").distinct())
    while True:
        onward = closure.select(F.col("src").alias("_mid"), F.col("dst").alias("_next"))
        step = frontier.join(onward, F.col("dst") == F.col("_mid")).select("src", F.col("_next").alias("dst")).distinct()
        fresh = cut_lineage(step.join(closure, ["src", "dst"], "left_anti"))
        if fresh.limit(1).count() == 0:
            return closure
        # Every piece of the union is already materialised, so the plan stays shallow.
        closure = closure.unionByName(fresh)
        frontier = fresh


def cycle_groups(edges: DataFrame) -> DataFrame:
    """``id`` and ``root`` for nodes of ``edges`` (src, dst) that reach each other; one root per group.

    Such nodes reach the same nodes, so a closure over roots stays small where one over
    nodes holds every pair of a group. Each pass tells a node the busiest node that reaches
    it and the busiest one that it reaches. If both are the same, the two are on a cycle. Nodes
    of one group agree in both, so other edges are left out of the next pass. Nodes that are
    missing stand for themselves. A cycle too long for the steps may stay in several
    groups; their roots still reach each other.
    """
    links = edges.select("src", "dst").where("src <> dst").distinct()
    found = edges.select(F.col("src").alias("id"), F.col("dst").alias("root")).limit(0)
    for _ in range(CYCLE_PASSES):
        # A node on a cycle has edges in both directions.
        links = cut_lineage(
            links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
        )
        if links.isEmpty():
            break
        busy = links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
        label = F.struct("n", "id")
        state, before = busy.select("id", label.alias("above"), label.alias("below")), None
        for _ in range(CYCLE_STEPS):
            down = links.join(state.select(F.col("id").alias("src"), "above"), "src").select(F.col("dst").alias("id"), "above")
            up = links.join(state.select(F.col("id").alias("dst"), "below"), "dst").select(F.col("src").alias("id"), "below")
            told = state.unionByName(down, allowMissingColumns=True).unionByName(up, allowMissingColumns=True)
            state = cut_lineage(told.groupBy("id").agg(F.max("above").alias("above"), F.max("below").alias("below")))
            now = state.agg(F.bit_xor(F.xxhash64("id", "above", "below"))).first()
            if now == before:
                break
            before = now
        met = F.col("above.id") == F.col("below.id")
        found = found.unionByName(state.where(met).select("id", F.col("above.id").alias("root")))
        rest = state.where(~met)
        links = links.join(rest.select(F.col("id").alias("src"), "above", "below"), "src").join(
            rest.select(F.col("id").alias("dst"), "above", "below"), ["dst", "above", "below"]
        ).select("src", "dst")
    return found


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` for every id of ``links`` (columns ``a`` and ``b``).

    The root is the smallest id of the component. Each round links the neighbours of
    every id, and the id itself, to the smallest of them, which about halves distances;
    stars stay as they are. Only a count and a checksum of the links come to the
    driver. Loops and repeated links are harmless.
    """
    edges = cut_lineage(_ordered(links))
    before = None
    for _ in range(MAX_ROUNDS):
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = both.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(_ordered(moved.unionByName(lowest.select("a", F.col("low").alias("b")))))
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    members = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger id in ``a``, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
