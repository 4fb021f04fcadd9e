"""Iterative graph algorithms as DataFrame loops.

Both algorithms avoid materialising all pairs within a group: components link
each member of a group to its smallest member, and the finished-ahead score
pushes score mass through ordered suffix sums within each race. Each step's
state is written to the cluster's checkpoint folder, so lineage stays short
and a lost executor only recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.scratch import ScratchTables
from paddock.session import ensure_reliable_checkpoints

# Two numbers for each of so many drivers take a few dozen MB in a task.
BROADCAST_ROWS = 1_000_000


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state in the checkpoint folder (reliable)."""
    ensure_reliable_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest reachable id of every node that has a smaller one to reach.

    ``edges`` holds undirected links between comparable ids; rows with a NULL
    end and self-links say nothing and are ignored. Returns (node,
    component_id) for each linked node except the smallest of its component,
    which, like unlinked nodes, is its own component: left-join the result and
    fall back to the node itself.

    Alternates large-star and small-star steps: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows. The edge
    set shrinks to one star per component in a number of steps logarithmic in
    the longest chain; the loop ends when a step changes nothing. Minima are
    pre-aggregated before each shuffle, so a node with very many links is one
    row there, and adaptive execution splits its side of the join. Minima are
    never broadcast: there is one for each node, and every step would leave its
    copy in the driver's memory.
    """
    scratch = ScratchTables(edges.sparkSession, "components")
    ends = edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
    current = scratch.replace(
        ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(), "edges")
    state = _edge_state(current)
    while state[0]:
        current = scratch.replace(_small_star(_large_star(current)), "edges")
        previous, state = state, _edge_state(current)
        if state == previous:
            break
    return scratch.finish(current.select(F.col("u").alias("node"), F.col("v").alias("component_id")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    upward = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return upward.join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lowest.select("u", F.col("m").alias("v")).unionAll(moved).distinct()


def _edge_state(edges: DataFrame) -> tuple:
    """A count and order-free digests that tell two edge sets apart."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.bit_xor(F.xxhash64("v", "u"))).first())


def shared_group_components(memberships: DataFrame, node: str, group: list[str]) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    ``memberships`` has one row per (node, group...) membership. Returns one
    row per node with component_id, the smallest node id reachable. Each group
    links its members to its smallest member: as many links as members.
    """
    lowest = memberships.groupBy(*group).agg(F.min(node).alias("_lowest"))
    links = memberships.join(lowest, group).select(F.col(node).alias("a"), F.col("_lowest").alias("b"))
    found = connected_components(links)
    nodes = memberships.select(node).distinct()
    return (nodes.join(found, nodes[node] == found["node"], "left")
            .select(nodes[node], F.coalesce("component_id", nodes[node]).alias("component_id")))


def finished_ahead_scores(classified: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                          max_rounds: int = 300) -> DataFrame:
    """Link-analysis score over the "finished behind" graph of race results.

    ``classified`` has (race_id, driver_id, position) with position not NULL.
    Every result a sends weight 1 to every result b of the same race that
    finished strictly ahead of it; scores follow a damped random walk with
    dangling mass spread evenly. Per round, each result's inflow is the sum of
    s(a)/W(a) over results behind it: a running sum from the back of the race.
    Results are dealt out by race once and stay there; a round sends the few
    numbers of each driver to them, and shuffles only sums for each driver.
    """
    tasks = int(classified.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _cut(classified.select("race_id", "driver_id", "position").repartition(tasks, "race_id")
                .sortWithinPartitions("race_id", F.desc("position")))
    per_pos = rows.groupBy("race_id", "position").agg(F.count(F.lit(1)).alias("_c"))
    ahead_w = (Window.partitionBy("race_id").orderBy("position")
               .rangeBetween(Window.unboundedPreceding, -1))
    ahead = per_pos.select("race_id", "position",
                           F.coalesce(F.sum("_c").over(ahead_w), F.lit(0)).alias("_ahead"))
    nodes = _cut(rows.join(ahead, ["race_id", "position"])
                 .groupBy("driver_id").agg(F.sum("_ahead").cast("double").alias("out_w")))
    n = nodes.count()
    if not n:
        return nodes.select("driver_id", F.lit(0.0).alias("score"))
    scores = _cut(nodes.select("driver_id", F.lit(1.0 / n).alias("score")))
    dangling = scores.join(nodes, "driver_id").where(F.col("out_w") == 0) \
        .agg(F.sum("score")).first()[0] or 0.0
    behind_w = (Window.partitionBy("race_id").orderBy(F.desc("position"))
                .rangeBetween(Window.unboundedPreceding, -1))
    for _ in range(max_rounds):
        share = (scores.join(nodes, "driver_id")
                 .select("driver_id", F.when(F.col("out_w") > 0, F.col("score") / F.col("out_w"))
                         .otherwise(F.lit(0.0)).alias("_t")))
        share = F.broadcast(share) if n <= BROADCAST_ROWS else share
        inflow = (rows.join(share, "driver_id").select("driver_id", F.sum("_t").over(behind_w).alias("_in"))
                  .groupBy("driver_id").agg(F.sum("_in").alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = _cut(nodes.join(inflow, "driver_id", "left").select(
            "driver_id", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("score"),
            "out_w"))
        stats = (new.join(scores.withColumnRenamed("score", "_old"), "driver_id")
                 .agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("delta"),
                      F.sum(F.when(F.col("out_w") == 0, F.col("score"))).alias("dangling"))
                 .first())
        scores = new.select("driver_id", "score")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return scores
    raise RuntimeError(f"scores still move by {stats['delta']:.3g} after {max_rounds} rounds")
