"""Connected components of customers linked through shared policies.

The graph is bipartite: customers on one side, policies on the other, one
edge per distinct (customer, policy) pair of the clean claims.  Components
are found by min-label propagation that alternates between the two sides:
every policy takes the smallest label among its customers, then every
customer the smallest label among its policies.  Labels start as the
customer ids, so on convergence each customer's label is the smallest
customer id of its component.

Most policies have a single customer and link nobody.  They are left out
before the first round, and so are the customers that no other policy links.

A group policy with hundreds of thousands of members, or the component it
forms, is a hot key of every join below.  Each join therefore reads both of
its sides from written tables: only between two plain shuffles can adaptive
execution split a hot key over several tasks.  Grouped minima are partly
aggregated before their shuffle, and no step forms customer pairs.

Each round also jumps labels: a node whose label is another node takes
that node's label when smaller, which halves label chains, so the number of
rounds grows with the logarithm of a component's diameter.  The written
tables lie in the shared checkpoint folder and keep the lineage one step
long.  Labels only ever fall, so the rounds end by themselves.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def labels_through_hubs(edges: DataFrame, hub_label: DataFrame) -> DataFrame:
    """(node, new): the smallest label among each node's hubs."""
    return edges.join(hub_label, "hub").groupBy("node").agg(F.min("hub_label").alias("new"))


def jump(stepped: DataFrame) -> DataFrame:
    """(node, label, next): each node takes its label's own label if smaller."""
    hop = stepped.select(F.col("node").alias("step"), F.col("step").alias("hop"))
    return (stepped.join(hop, "step", "left")
            .select("node", "label", F.least("step", F.coalesce("hop", "step")).alias("next")))


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame, work_dir: str) -> DataFrame:
    """(node, component) for every node.

    edges: (node, hub) pairs linking nodes through hubs; nodes: (node) of
    every node, linked or not.  The component is the smallest node id
    reachable through shared hubs."""
    edges = _written(edges.select("node", "hub").distinct(), f"{work_dir}/edges")
    shared = _written(edges.groupBy("hub").count().filter("count > 1").select("hub"), f"{work_dir}/shared")
    edges = _written(edges.join(shared, "hub", "left_semi").select("node", "hub"), f"{work_dir}/linking")
    labels = _written(edges.select("node").distinct().withColumn("label", F.col("node")), f"{work_dir}/linked")
    for rnd in count():
        out = f"{work_dir}/round-{rnd:05d}"
        hub_label = _written(edges.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label")),
                             f"{out}/hubs")
        via_hubs = _written(labels_through_hubs(edges, hub_label), f"{out}/via")
        stepped = _written(labels.join(via_hubs, "node", "left")
                           .select("node", "label", F.least("label", F.coalesce("new", "label")).alias("step")),
                           f"{out}/stepped")
        updated = _written(jump(stepped), f"{out}/labels")
        labels = updated.select("node", F.col("next").alias("label"))
        if updated.filter(F.col("next") < F.col("label")).isEmpty():
            return _written(nodes.select("node").distinct().join(labels, "node", "left")
                            .select("node", F.coalesce("label", "node").alias("component")), f"{work_dir}/components")


def with_component_sizes(components: DataFrame, work_dir: str) -> DataFrame:
    """Add component_size.  Sizes are counted with map-side partial counts
    and written, so that the join back on the component id can be split."""
    sizes = _written(components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")),
                     f"{work_dir}/sizes")
    return components.join(sizes, "component").select("node", "component", "component_size")
