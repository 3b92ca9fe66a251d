"""Security identity resolution: tickers and SEDOL/ISIN codes reported on the
same holdings line are linked, and each connected group is one security.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. (SoCC 2014): every round is two aggregates and two joins
over the edge list, no node ever gathers its neighbour list, and the
number of rounds grows with the logarithm of the component size.  The edge
list is checkpointed to the shared checkpoint folder each round, so the
lineage stays one round long and a lost executor recomputes one round at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEP = "|"


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges as (hi, lo) with hi > lo; self loops removed."""
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's neighbourhood."""
    sym = _both_ways(edges)
    mins = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    out = sym.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _oriented(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    sym = _both_ways(edges)
    smaller = sym.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = mins.select("u", F.col("m").alias("v"))
    return _oriented(linked.unionByName(own))


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, label) for every node of an undirected edge list ``(u, v)``; label is the component minimum."""
    current = _oriented(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        if nxt.count() == current.count() and nxt.exceptAll(current).isEmpty():
            current = nxt
            break
        current = nxt
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    sym = _both_ways(current)
    labels = sym.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node"), F.least("u", "m").alias("label")
    )
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("label")
    )


def security_identity_resolution(holdings: DataFrame) -> DataFrame:
    """Every symbol and SEDOL/ISIN node with the smallest node of its group and the group size."""
    sym_node = F.concat(F.lit("symbol" + _SEP), F.col("symbol"))
    code_node = F.concat(F.lit("sedol_isin" + _SEP), F.col("sedol_isin"))
    # one scan of holdings: the distinct (symbol node, code node) pairs, NULL
    # sides kept, checkpointed because nodes and links both read them
    pairs = (
        holdings.where(F.col("symbol").isNotNull() | F.col("sedol_isin").isNotNull())
        .select(sym_node.alias("u"), code_node.alias("v"))
        .distinct()
        .checkpoint()
    )
    nodes = (
        pairs.where(F.col("u").isNotNull()).select(F.col("u").alias("node"))
        .unionByName(pairs.where(F.col("v").isNotNull()).select(F.col("v").alias("node")))
        .distinct()
    )
    links = pairs.where(F.col("u").isNotNull() & F.col("v").isNotNull())
    labels = connected_components(links)
    grouped = nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("label")
    )
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))

    def kind(c):
        return F.substring_index(c, _SEP, 1)

    def value(c):
        return F.expr(f"substring({c}, length(substring_index({c}, '{_SEP}', 1)) + 2)")

    return grouped.join(sizes, "label").select(
        kind(F.col("node")).alias("kind"),
        value("node").alias("value"),
        kind(F.col("label")).alias("group_kind"),
        value("label").alias("group_value"),
        "group_size",
    )
