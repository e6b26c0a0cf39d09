"""Corporate investment networks built from annual reports.

Companies are nodes named by registration number. A dossier's company points
to every company its annual reports list under ``inv_ents`` (companies it
invested in). Repeated dossiers and repeated mentions give one edge; a company
listing itself is ignored; values are compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestrel.operators.graph import connected_components, reachability
from nestrel.sources.tables import read_table
from nestrel.workspace import cut_lineage


_NETWORK = """
own AS (SELECT bus.base.reg_no AS src, ent.reports AS reports FROM dossiers),
reps AS (SELECT src, unnest(reports) AS r FROM own),
inv AS (SELECT src, unnest(r.inv_ents) AS e FROM reps WHERE r IS NOT NULL),
nodes AS (SELECT src AS id FROM own WHERE src IS NOT NULL
          UNION SELECT e.reg_no FROM inv WHERE e IS NOT NULL AND e.reg_no IS NOT NULL),
edges AS (SELECT DISTINCT src, e.reg_no AS dst FROM inv
          WHERE src IS NOT NULL AND e IS NOT NULL AND e.reg_no IS NOT NULL AND e.reg_no <> src)"""

#: Connected groups from the full undirected closure (fine for small inputs only).
INVESTMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_NETWORK},
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
closure(a, b) AS (SELECT id, id FROM nodes UNION SELECT c.a, u.dst FROM closure c JOIN und u ON c.b = u.src)
SELECT a AS reg_no, min(b) AS group_id, CAST(count(*) AS BIGINT) AS group_size FROM closure GROUP BY a
"""

#: Reach and depth by breadth-first search, each pair kept at its first (shortest) distance.
INVESTMENT_REACH_SQL = f"""
WITH RECURSIVE {_NETWORK},
bfs(src, dst, d) USING KEY (src, dst) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT b.src, e.dst, b.d + 1 FROM bfs b JOIN edges e ON b.dst = e.src
  WHERE b.src <> e.dst AND NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.src = b.src AND r.dst = e.dst)
)
SELECT n.id AS reg_no, CAST(count(b.dst) AS BIGINT) AS reachable, CAST(coalesce(max(b.d), 0) AS INTEGER) AS depth
FROM nodes n LEFT JOIN bfs b ON b.src = n.id GROUP BY n.id
"""


def investment_edges(dossiers: DataFrame) -> DataFrame:
    """Distinct ``src -> dst`` edges, investor to invested, without self-edges."""
    reports = dossiers.select(
        F.col("bus.base.reg_no").alias("src"), F.explode("ent.reports").alias("r")
    ).where(F.col("src").isNotNull())
    listed = reports.select("src", F.explode("r.inv_ents").alias("e")).select(
        "src", F.col("e.reg_no").alias("dst")
    )
    return listed.where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src"))).distinct()


def investment_nodes(dossiers: DataFrame) -> DataFrame:
    """Every registration number that names a dossier's company or an investee."""
    own = dossiers.select(F.col("bus.base.reg_no").alias("id"))
    listed = dossiers.select(F.explode("ent.reports").alias("r")).select(
        F.explode("r.inv_ents").alias("e")
    ).select(F.col("e.reg_no").alias("id"))
    return own.unionByName(listed).where(F.col("id").isNotNull()).distinct()


def investment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected corporate groups: each company with its group's smallest reg_no and size."""
    dossiers = read_table(spark, folder, "dossiers")
    nodes = cut_lineage(investment_nodes(dossiers))
    components = connected_components(nodes, investment_edges(dossiers))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("id").alias("reg_no"),
        F.col("component").alias("group_id"),
        F.col("group_size").cast("long").alias("group_size"),
    )


def investment_reach(spark: SparkSession, folder: str) -> DataFrame:
    """For each company: how many companies its investments reach, and the longest shortest chain."""
    dossiers = read_table(spark, folder, "dossiers")
    nodes = cut_lineage(investment_nodes(dossiers))
    reach = reachability(nodes, investment_edges(dossiers))
    return reach.select(F.col("id").alias("reg_no"), "reachable", "depth")
