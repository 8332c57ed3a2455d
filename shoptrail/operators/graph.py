"""PageRank over a weighted directed graph held as DataFrames.

Scores live in a DataFrame with one row per node.  Each iteration joins the
edge probabilities with the current scores, sums the incoming mass per node and
adds the teleport and dangling-node mass.  Edges and scores are hash
partitioned by node once, with the same partition count, so the join in each
iteration needs no shuffle; the only shuffle is the sum by destination.  One
small aggregate per iteration returns the L1 change and the next dangling mass
to the driver as two numbers, and the score frame is checkpointed each
iteration so the plan never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import checkpoint_root


#: Edges per partition of the iteration; a small graph iterates in one partition.
EDGES_PER_PARTITION = 50_000


def _partitions(df: DataFrame, edges: int) -> int:
    """Partitions for the iteration: enough for the graph, at most the shuffle setting."""
    cap = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(cap, -(-edges // EDGES_PER_PARTITION)))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
) -> DataFrame:
    """Stationary visit probability of a random surfer.

    ``nodes`` has a ``node`` column; ``edges`` has ``src``, ``dst`` and a
    positive ``weight``.  From a node the surfer follows an out-edge with
    probability proportional to its weight; a node without out-edges jumps to
    every node uniformly.  With probability ``1 - damping`` it teleports
    uniformly.  Iterates until the L1 change is below ``tol``.  Returns
    ``node, score`` with scores summing to 1.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    probs = (
        edges.join(out, "src")
        .select(F.col("src").alias("node"), "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .checkpoint(eager=True)
    )
    parts = _partitions(nodes, probs.count())
    probs = probs.repartition(parts, "node").checkpoint(eager=True)
    flagged = (
        nodes.select("node")
        .distinct()
        .join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .repartition(parts, "node")
        .checkpoint(eager=True)
    )
    n = flagged.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    scores = flagged.select("node", "dangling", F.lit(1.0 / n).alias("score"))
    dangling_mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iter):
        incoming = (
            probs.join(scores.select("node", "score"), "node")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inc"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            flagged.join(incoming, "node", "left")
            .select("node", "dangling", (F.lit(base) + damping * F.coalesce("inc", F.lit(0.0))).alias("score"))
            .repartition(parts, "node")
            .checkpoint(eager=True)
        )
        stats = (
            new.join(scores.select("node", F.col("score").alias("old")), "node")
            .agg(
                F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
                F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)).alias("dm"),
            )
            .first()
        )
        scores = new
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"scores still change by more than {tol} after {max_iter} iterations")
    return scores.select("node", "score")
