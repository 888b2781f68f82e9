"""Graph jobs over the transfer edge list: hop distance from sanctioned
addresses and PageRank hub scores.

Edges are distinct (sender, receiver) pairs, so a hot wallet contributes
one edge per counterparty however many transfers it makes.  Each step is a
join of the current frontier or rank vector with the edge list followed by
an aggregate by destination (combined map-side, so a hub receiving a third
of all edges is not summed in one task).  Iterations write their state to
the cluster's checkpoint folder, which cuts the lineage and lets a job that
loses executors resume from the last step instead of from the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.operators.lookup import materialize
from stablewatch.plans import logs as L
from stablewatch.plans import sanctions as S
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs


def transfer_edges(classified: DataFrame, drop_zero: bool) -> DataFrame:
    e = classified.where(F.col("from_addr").isNotNull() & F.col("to_addr").isNotNull() & (F.col("from_addr") != F.col("to_addr")))
    if drop_zero:
        z = F.lit(config.ZERO_ADDRESS)
        e = e.where((F.col("from_addr") != z) & (F.col("to_addr") != z))
    return e.select(F.col("from_addr").alias("src"), F.col("to_addr").alias("dst")).distinct()


_checkpoint = materialize


def hop_distance(edges: DataFrame, seeds: DataFrame, max_hops: int = 3) -> DataFrame:
    """Shortest directed hop count from any seed, for addresses within
    ``max_hops``; seeds have hop 0 whether or not they have edges."""
    visited = _checkpoint(seeds.select("address").distinct().withColumn("hops", F.lit(0)))
    frontier = visited.select("address")
    for h in range(1, max_hops + 1):
        reached = frontier.join(edges, frontier["address"] == edges["src"]).select(F.col("dst").alias("address")).distinct()
        new = reached.join(visited.select("address"), "address", "left_anti").withColumn("hops", F.lit(h))
        new = _checkpoint(new)
        if new.limit(1).count() == 0:
            break
        visited = _checkpoint(visited.unionByName(new))
        frontier = new.select("address")
    return visited.select("address", F.col("hops").cast("int"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly:
    ``r(v) = (1-d)/N + d x (sum over u->v of r(u)/out(u) + D/N)``; iterates
    until the L1 change is below ``tol``."""
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = edges.select(F.col("src").alias("address")).unionByName(edges.select(F.col("dst").alias("address"))).distinct()
    nodes = nodes.join(out_deg.withColumnRenamed("src", "address"), "address", "left").fillna(0, ["deg"])
    # Every round shuffles the graph, so addresses are replaced by numbers first.
    nodes = _checkpoint(nodes.withColumn("id", F.monotonically_increasing_id()))
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(0.0).alias("score"))
    number = lambda end: nodes.select(F.col("address").alias(end), F.col("id").alias(f"{end}_id"))
    links = _checkpoint(edges.join(number("src"), "src").join(number("dst"), "dst").select("src_id", "dst_id").repartition("src_id"))
    ranks = nodes.select("id", "deg", F.lit(1.0 / n).alias("score"))
    dangling = ranks.where(F.col("deg") == 0).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        shares = ranks.where(F.col("deg") > 0).select(F.col("id").alias("src_id"), (F.col("score") / F.col("deg")).alias("share"))
        contrib = links.join(shares, "src_id").groupBy(F.col("dst_id").alias("id")).agg(F.sum("share").alias("inflow"))
        teleport = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("id", "deg", F.col("score").alias("old")).join(contrib, "id", "left")
        new = new.select(
            "id", "deg", "old", (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")
        )
        new = _checkpoint(new)
        stats = new.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("l1"),
            F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("score"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("id", "deg", "score")
        dangling = stats["dangling"]
        if stats["l1"] < tol:
            break
    else:
        raise RuntimeError(f"scores still changed by {stats['l1']} after {max_iter} rounds")
    return nodes.join(ranks.select("id", "score"), "id").select("address", "score")


def period_classified(inp: Inputs) -> DataFrame:
    return TR.classified_chain(inp).where(L.in_period(F.col("ts"), config.PERIOD_START, config.PERIOD_END))


# --- jobs -------------------------------------------------------------------


def sanction_hop_distance_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    edges = _checkpoint(transfer_edges(period_classified(inp), drop_zero=True))
    return hop_distance(edges, S.sanctions_chain(inp))


def address_hub_scores_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    edges = _checkpoint(transfer_edges(period_classified(inp), drop_zero=False))
    return pagerank(edges)
