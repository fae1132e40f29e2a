"""Graph jobs against brute force on small hand-built graphs."""

from collections import defaultdict, deque

from pyspark.sql import functions as F

from trailscope.plans import graphs


def test_components_match_union_find(spark):
    edges = [("i1", "r1"), ("i1", "r2"), ("i2", "r2"), ("i3", "r3"), ("i4", "r4"), ("i4", "r3"), ("i5", "r5")]
    ev = spark.createDataFrame([(f"e{n}", i) for n, (i, _) in enumerate(edges)], "event_id string, principal_id string")
    ev = ev.select("event_id", F.lit("2026-10-05 00:00:00").cast("timestamp").alias("event_time"),
                   "principal_id", F.lit(None).cast("string").alias("identity_arn"),
                   F.lit(None).cast("string").alias("access_key_id"), F.lit("IAMUser").alias("identity_type"),
                   F.lit(None).cast("string").alias("invoked_by"))
    res = spark.createDataFrame([(f"e{n}", r) for n, (_, r) in enumerate(edges)], "event_id string, resource_name string")
    res = res.select("event_id", F.lit("2026-10-05 00:00:00").cast("timestamp").alias("event_time"), "resource_name")
    out = {r["resource_name"]: (r["component"], r["resources"], r["identities"])
           for r in graphs.affected_resource_graph(ev, res).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for i, r in edges:
        parent[find("I" + i)] = find("R" + r)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    for members in groups.values():
        rs = sorted(m[1:] for m in members if m[0] == "R")
        ids = [m for m in members if m[0] == "I"]
        for r in rs:
            assert out[r] == (rs[0], len(rs), len(ids))


def test_reach_matches_bfs(spark):
    edges = [("u", "A"), ("A", "B"), ("B", "C"), ("C", "A"), ("u", "C"), ("x", "x")]
    rows = [(f"e{n}", "AssumeRole", "IAMUser", h, None, None, '{"roleArn":"%s"}' % r)
            for n, (h, r) in enumerate(edges)]
    ev = spark.createDataFrame(rows, "event_id string, event_name string, identity_type string, identity_arn string, "
                                     "issuer_arn string, error_code string, request_parameters string")
    ev = ev.withColumn("invoked_by", F.lit(None).cast("string"))
    got = {(r["holder"], r["role_arn"]): r["hops"] for r in graphs.role_assumption_reach(ev).collect()}
    adj = defaultdict(set)
    for h, r in edges:
        adj[h].add(r)
    want = {}
    for start in list(adj):
        q = deque([(n, 1) for n in adj[start]])
        seen = {}
        while q:
            n, d = q.popleft()
            if n in seen:
                continue
            seen[n] = d
            q.extend((m, d + 1) for m in adj.get(n, ()))
        want.update({(start, n): d for n, d in seen.items()})
    assert got == want


def test_long_chain_is_one_component(spark):
    # A path of 301 resources joined by 300 identities: spreading labels one
    # resource per round would need 300 rounds; every resource must still end
    # labelled with the smallest name, at the far end of the chain.
    n = 300
    edges = [(f"i{k:04d}", f"r{k:04d}") for k in range(n)] + [(f"i{k:04d}", f"r{k + 1:04d}") for k in range(n)]
    ev = spark.createDataFrame([(f"e{m}", i) for m, (i, _) in enumerate(edges)], "event_id string, principal_id string")
    ev = ev.select("event_id", F.lit("2026-10-05 00:00:00").cast("timestamp").alias("event_time"),
                   "principal_id", F.lit(None).cast("string").alias("identity_arn"),
                   F.lit(None).cast("string").alias("access_key_id"), F.lit("IAMUser").alias("identity_type"),
                   F.lit(None).cast("string").alias("invoked_by"))
    res = spark.createDataFrame([(f"e{m}", r) for m, (_, r) in enumerate(edges)], "event_id string, resource_name string")
    res = res.select("event_id", F.lit("2026-10-05 00:00:00").cast("timestamp").alias("event_time"), "resource_name")
    out = graphs.affected_resource_graph(ev, res).collect()
    assert len(out) == n + 1
    assert {(r["component"], r["resources"], r["identities"]) for r in out} == {("r0000", n + 1, n)}
