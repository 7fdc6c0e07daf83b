"""Effective privileges and the groups of roles that contain each other."""

from __future__ import annotations

import random

from ledgerframe.operators import graph

EVENT = "seq long, action string, grantee string, role_name string, schema_name string, object_name string, privilege string"


def _reach(edges):
    """Every node with all nodes that it reaches, itself included."""
    found = {n: {n} for e in edges for n in e}
    while True:
        more = {n: s.union(*(found[b] for a, b in edges if a in s)) for n, s in found.items()}
        if more == found:
            return found
        found = more


def _random_log(seed, n=700):
    """A made-up grant log with nested roles, late revokes and grants on objects not yet created."""
    rnd = random.Random(seed)
    roles, users, events = [f"r{i}" for i in range(14)], [f"u{i}" for i in range(12)], []
    for seq in range(1, n + 1):
        action = rnd.choices(["CREATE", "GRANT", "REVOKE", "ADD_MEMBER", "DROP_MEMBER"], [2, 5, 4, 2, 2])[0]
        who, schema, name = rnd.choice(roles + users), rnd.choice("ab"), f"t{rnd.randrange(25)}"
        if action == "CREATE":
            events.append((seq, action, None, None, schema, name, None))
        elif action in ("GRANT", "REVOKE"):
            privilege = rnd.choice(["select", "UPDATE", "ALL", "USAGE"])
            events.append((seq, action, who, None, schema, None if rnd.random() < 0.1 else name, privilege))
        else:
            events.append((seq, action, who, rnd.choice(roles), None, None, None))
    return events


def test_cycle_groups_hold_the_nodes_that_reach_each_other(spark):
    rnd = random.Random(4)
    edges = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(55)] + [(50, 51), (51, 52), (52, 50), (52, 53), (53, 54), (54, 53)]
    root = {r.id: r.root for r in graph.cycle_groups(spark.createDataFrame(edges, "src long, dst long")).collect()}
    reach = _reach(edges)
    for a in reach:
        for b in reach:
            assert (root.get(a, a) == root.get(b, b)) == (b in reach[a] and a in reach[b])
