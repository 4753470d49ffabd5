"""The route network: airports as nodes, flown routes as edges.

Edges are reduced from flights with map-side partial aggregation, so the
graph has one row per route however many flights there are. The iterative
algorithms below run as DataFrame joins and aggregates; every iteration's
result is checkpointed to the session's shared checkpoint folder so plans
and recovery lineage stay short, and a lost executor recomputes at most one
iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.reports import busiest_origin, route_counts
from tarmac.session import cut_lineage
from tarmac.sources.tables import read_flight_records

DAMPING = 0.85
# PageRank stops when the summed absolute change of all ranks falls below this.
PAGERANK_TOLERANCE = 1e-12
PAGERANK_MAX_ITERATIONS = 200
# Iterations run between two convergence checks (each check is one small job).
PAGERANK_CHECK_EVERY = 5


def route_edges(raw: DataFrame) -> DataFrame:
    """Directed edges (src, dst, weight) with weight = staged rows on the route.

    They are stored, so that the algorithms, which read them several times, scan the flights once.
    """
    return cut_lineage(route_counts(raw).select(
        F.col("ORIGINAIRPORTCODE").alias("src"), F.col("DESTAIRPORTCODE").alias("dst"),
        F.col("flights").alias("weight")))


def graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest-label propagation over the undirected graph: (node, component)."""
    und = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    und = cut_lineage(und)
    labels = cut_lineage(graph_nodes(edges).select("node", F.col("node").alias("component")))
    while True:
        offered = (und.join(labels, und["src"] == labels["node"])
                   .groupBy(F.col("dst").alias("node")).agg(F.min("component").alias("offer")))
        updated = (labels.join(offered, "node", "left")
                   .select("node", F.least("component", F.coalesce("offer", "component")).alias("component"),
                           (F.col("offer") < F.col("component")).alias("changed")))
        updated = cut_lineage(updated)
        if not updated.filter(F.col("changed")).limit(1).count():
            return updated.select("node", "component")
        labels = updated.select("node", "component")


def airport_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport's connected component (its smallest code) and the component's size."""
    comp = connected_components(route_edges(read_flight_records(spark, folder)))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("airport_code"), "component", "component_size")


def bfs_hops(edges: DataFrame, source_code) -> DataFrame:
    """Fewest directed edges from the source to every node: (node, hops), null if unreachable."""
    spark = edges.sparkSession
    out_edges = cut_lineage(edges.select("src", "dst").distinct())
    reached = cut_lineage(spark.createDataFrame([(source_code, 0)], "node string, hops int"))
    frontier = reached
    hops = 0
    while True:
        hops += 1
        nxt = (out_edges.join(frontier, out_edges["src"] == frontier["node"])
               .select(F.col("dst").alias("node")).distinct()
               .join(reached, "node", "left_anti")
               .select("node", F.lit(hops).alias("hops")))
        nxt = cut_lineage(nxt)
        if not nxt.limit(1).count():
            break
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt
    return graph_nodes(edges).join(reached, "node", "left")


def hop_distance_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest flight legs from the busiest departure airport to every airport."""
    raw = read_flight_records(spark, folder)
    known = raw.filter(F.col("ORIGINAIRPORTCODE").isNotNull() & F.col("DESTAIRPORTCODE").isNotNull())
    # The hub is a single value; it seeds the search as a one-row frame.
    hub = busiest_origin(known).first()
    edges = route_edges(known)
    if hub is None:
        return spark.createDataFrame([], "airport_code string, hops int, hub string")
    return bfs_hops(edges, hub["hub"]).select(
        F.col("node").alias("airport_code"), F.col("hops").cast("int"), F.lit(hub["hub"]).alias("hub"))


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = PAGERANK_TOLERANCE,
             max_iter: int = PAGERANK_MAX_ITERATIONS) -> DataFrame:
    """Weighted PageRank by power iteration: (node, rank), ranks summing to 1.

    Rank of nodes without out-edges is spread evenly over all nodes. An error
    is raised if the ranks still change by ``tol`` or more after ``max_iter``
    iterations.
    """
    nodes = cut_lineage(graph_nodes(edges))
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    trans = cut_lineage(edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = cut_lineage(nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        dangling = ranks.filter(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = ranks.join(contrib, "node", "left").select(
            "node", "has_out",
            (F.lit(base) + damping * F.coalesce("c", F.lit(0.0)) + damping * dangling / n).alias("rank"),
            F.abs(F.col("rank") - (F.lit(base) + damping * F.coalesce("c", F.lit(0.0)) + damping * dangling / n))
            .alias("delta"))
        # Each iteration reads the previous ranks twice, so it is checkpointed before the next
        # one: without it, the repeated references would recompute earlier iterations.
        new = cut_lineage(new)
        if i % PAGERANK_CHECK_EVERY == 0 or i == max_iter:
            change = new.agg(F.sum("delta")).first()[0]
            if change is None or change < tol:
                return new.select("node", "rank")
        ranks = new.select("node", "has_out", "rank")
    raise RuntimeError(f"ranks still changed by {change} after {max_iter} iterations")


def route_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of airports on the route network weighted by flights."""
    ranks = pagerank(route_edges(read_flight_records(spark, folder)))
    return ranks.select(F.col("node").alias("airport_code"), F.col("rank").cast("double"))
