"""Graph algorithms over edge DataFrames, as iterated joins and aggregates.

The algorithms run as a short loop of ordinary Spark jobs. Each round's result
is checkpointed to the session's shared checkpoint folder, so the plan of a
round never grows with the number of rounds and a lost executor only costs the
current round. Hot vertices (one node with a very large degree) show up as
skewed join keys; adaptive execution splits those partitions.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestrel.workspace import cut_lineage

log = logging.getLogger(__name__)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` and is
    taken as undirected. Ids must be comparable (strings compare by code
    point). Each round every node takes the smallest label among itself and
    its neighbours, then jumps to its label's label, which shortens long chains
    quickly. Labels only decrease and stay inside the component, so when no
    label changes each node holds its component's minimum. Returns ``id,
    component``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct())
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")))
    for rounds in count(1):
        offers = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")
        )
        lowest = (
            labels.select("id", "label", F.col("label").alias("old"))
            .unionByName(offers)
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        hop = lowest.select(F.col("id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = cut_lineage(
            lowest.join(hop, "label").select(
                "id", F.least(F.col("label"), F.col("label_of_label")).alias("label"), "old"
            )
        )
        labels = jumped.select("id", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            log.info("components settled after %d rounds", rounds)
            return labels.select("id", F.col("label").alias("component"))


def reachability(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For every node: how many other nodes it reaches along directed edges, and how far.

    In a network with a hub, every node that reaches the hub also reaches all that lies behind it, and these pairs
    grow with the square of the network. They are therefore counted and not listed: distances to and from the
    busiest node are found first, and the search from all nodes at once drops each pair that the way over that
    node joins as shortly. What lies behind such a pair is joined as shortly too, so no shorter way is lost. Each
    round extends the pairs first reached in the round before; cycles end the search instead of looping. The rows
    held are the pairs with a way that avoids the hub, or is shorter than the one over it.

    Returns ``id, reachable`` (other nodes reached) and ``depth`` (largest shortest distance, 0 when nothing is
    reached).
    """
    step = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    distances = _hub_distances(step)
    to_hub = distances.where(~F.col("onward")).select("id", F.col("d").alias("to_hub"))
    from_hub = distances.where("onward").select("id", F.col("d").alias("from_hub"))
    pairs = _pairs_besides_hub(step, to_hub, from_hub)

    # Nodes behind the hub count for all that reach it. Of these nodes, those that are reached sooner and the
    # starting node itself are missing at their distance from the hub; the farthest one left decides the depth.
    behind = F.col("to_hub").isNotNull() & F.col("from_hub").isNotNull()
    besides = pairs.groupBy(F.col("src").alias("id")).agg(
        F.count(F.when(~behind, 1)).alias("besides"), F.max("d").alias("farthest")
    )
    itself = to_hub.join(from_hub, "id").select("id", "from_hub")
    missing = pairs.where(behind).select(F.col("src").alias("id"), "from_hub").unionByName(itself)
    levels = cut_lineage(from_hub.groupBy("from_hub").agg(F.count("*").alias("size")))
    behind_hub, last = levels.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("from_hub"), F.lit(0))).first()
    emptied = missing.groupBy("id", "from_hub").agg(F.count("*").alias("size")).join(levels, ["from_hub", "size"])
    turn = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("from_hub")))
    emptied = emptied.select("id", (F.col("from_hub") == last + 1 - turn).alias("at_end")).where("at_end")
    emptied = emptied.groupBy("id").agg(F.count("*").alias("emptied"))

    found = nodes.select("id")
    for known in (besides, to_hub, from_hub, emptied):
        found = found.join(known, "id", "left")
    over_hub = F.when(F.col("to_hub").isNotNull(), behind_hub - F.col("from_hub").isNotNull().cast("long"))
    over_hub_depth = F.col("to_hub") + last - F.coalesce(F.col("emptied"), F.lit(0))
    return found.select(
        "id",
        (F.coalesce(F.col("besides"), F.lit(0)) + F.coalesce(over_hub, F.lit(0))).cast("long").alias("reachable"),
        F.greatest(F.col("farthest"), over_hub_depth, F.lit(0)).cast("int").alias("depth"),
    )


def _hub_distances(step: DataFrame) -> DataFrame:
    """``onward, id, d``: distances from the busiest node (``onward``) and to it, its own included.

    The busiest node is the one with the most ways of two steps through it. Without any, there are no rows.
    """
    leaving = step.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("leaving"))
    coming = step.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("coming"))
    ways = F.col("leaving").cast("double") * F.col("coming")
    hub = leaving.join(coming, "id").orderBy(ways.desc(), "id").limit(1)
    both = step.select(F.lit(True).alias("onward"), F.col("src").alias("id"), F.col("dst").alias("next")).unionByName(
        step.select(F.lit(False).alias("onward"), F.col("dst").alias("id"), F.col("src").alias("next"))
    )
    new = cut_lineage(hub.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("onward"), "id", F.lit(0).alias("d")))
    found = new
    for distance in count(1):
        reached = new.join(both, ["onward", "id"]).select("onward", F.col("next").alias("id")).distinct()
        new = cut_lineage(reached.join(found, ["onward", "id"], "left_anti").withColumn("d", F.lit(distance)))
        if new.isEmpty():
            return found
        found = found.unionByName(new)


def _pairs_besides_hub(step: DataFrame, to_hub: DataFrame, from_hub: DataFrame) -> DataFrame:
    """``src, dst, to_hub, from_hub, d``: pairs at a distance ``d`` that is shorter than over the hub.

    ``to_hub`` is the distance of ``src`` to the hub and ``from_hub`` that of ``dst`` from it, null where there is no way.
    """
    step = cut_lineage(
        step.join(to_hub.withColumnRenamed("id", "src"), "src", "left")
        .join(from_hub.withColumnRenamed("id", "dst"), "dst", "left")
        .select("src", "dst", "to_hub", "from_hub")
    )
    onward = step.select(F.col("src").alias("mid"), "dst", "from_hub")
    over_hub = F.col("to_hub") + F.col("from_hub")
    new = step.where(over_hub.isNull() | (over_hub > 1)).withColumn("d", F.lit(1))
    found = new
    for distance in count(2):
        reached = (
            new.select("src", F.col("dst").alias("mid"), "to_hub")
            .join(onward, "mid")
            .where((F.col("src") != F.col("dst")) & (over_hub.isNull() | (over_hub > distance)))
            .select("src", "dst", "to_hub", "from_hub")
            .distinct()
        )
        new = cut_lineage(reached.join(found, ["src", "dst"], "left_anti").withColumn("d", F.lit(distance)))
        if new.isEmpty():
            log.info("search ended after %d rounds", distance - 1)
            return found
        found = found.unionByName(new)


#: A round that adds less than this to every share ends the search.
NEGLIGIBLE = 1e-15


def shares_at_ends(steps: DataFrame) -> DataFrame:
    """How much of every node belongs to each end, over all chains of shares: ``src, dst, share, direct``.

    ``steps`` has one row for each ``src`` and ``dst``, the ``share`` of ``src`` that ``dst`` holds directly, and ``end``,
    true where ``dst`` never is a ``src``. The share of a chain is the product of its steps, and chains may run
    through circles. Each round joins the chains found so far with themselves, which doubles their length: a chain
    of a thousand steps takes ten rounds, and a circle that passes on nearly everything only a few more. ``direct`` is the share held in one
    step, 0 if none. The rows held are the pairs of nodes that chains of one length connect.
    """
    paths = cut_lineage(steps.select("src", "dst", "end", "share", F.when(F.col("end"), F.col("share")).otherwise(0.0).alias("direct")))
    for rounds in count(1):
        onward = paths.select(F.col("src").alias("mid"), "dst", "end", F.col("share").alias("rest"))
        longer = paths.where(~F.col("end")).select("src", F.col("dst").alias("mid"), "share").join(onward, "mid")
        added = longer.select("src", "dst", "end", (F.col("share") * F.col("rest")).alias("added"))
        found = paths.where("end").select("src", "dst", "end", "share", "direct")
        paths = cut_lineage(
            found.unionByName(added, allowMissingColumns=True)
            .groupBy("src", "dst", "end")
            .agg(
                (F.coalesce(F.sum("share"), F.lit(0.0)) + F.coalesce(F.sum("added"), F.lit(0.0))).alias("share"),
                F.coalesce(F.sum("direct"), F.lit(0.0)).alias("direct"),
                F.sum("added").alias("added"),
            )
        )
        if paths.where(F.col("end") & (F.col("added") > NEGLIGIBLE)).isEmpty():
            log.info("shares settled after %d rounds", rounds)
            return paths.where("end").select("src", "dst", "share", "direct")
