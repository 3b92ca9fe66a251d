"""Connected components against a plain union-find."""

import random

from fundlake.operators.identity import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        parent.setdefault(u, u)
        parent.setdefault(v, v)
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {n: min((m for m in parent if find(m) == find(n))) for n in parent}


def check(spark, edges):
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_long_chain(spark):
    nodes = [f"n{i:03d}" for i in range(60)]
    random.Random(1).shuffle(nodes)
    check(spark, list(zip(nodes, nodes[1:])))


def test_star_and_islands(spark):
    edges = [("hub", f"leaf{i}") for i in range(30)] + [("a", "b"), ("c", "d"), ("d", "e"), ("e", "c"), ("x", "x")]
    check(spark, edges)


def test_random_graph(spark):
    rng = random.Random(5)
    edges = [(f"v{rng.randrange(80)}", f"v{rng.randrange(80)}") for _ in range(70)]
    check(spark, edges)


def test_security_identities_on_holdings(spark):
    import os

    import duckdb

    from fundlake.operators.identity import security_identity_resolution
    from fundlake.sources.tables import holdings

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {(r.kind, r.value): (r.group_kind, r.group_value, r.group_size)
           for r in security_identity_resolution(holdings(spark, folder)).collect()}
    pairs = duckdb.connect().execute(f"SELECT symbol, sedol_isin FROM '{folder}/holdings.parquet'").fetchall()
    edges, nodes = [], set()
    for sym, code in pairs:
        a = None if sym is None else ("symbol", sym)
        b = None if code is None else ("sedol_isin", code)
        nodes.update(x for x in (a, b) if x)
        if a and b:
            edges.append((a, b))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def order(n):
        return (n[0].encode(), n[1].encode())

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted((ra, rb), key=order)
            parent[hi] = lo
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {}
    for members in groups.values():
        rep = min(members, key=order)
        for n in members:
            expected[n] = (rep[0], rep[1], len(members))
    assert got == expected
