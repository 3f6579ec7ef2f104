"""Incident hotspot clusters: recurring trouble spots as groups of dense map cells.

Incident reports (real incidents with a valid position, deduplicated) are counted
per map cell of ``1 / cells_per_degree`` degrees. A cell is dense when it holds at
least ``min_incidents`` distinct incidents. A cluster is a connected group of dense
cells, cells touching at an edge or a corner. This is density clustering on a grid:
its cost grows with the number of dense cells, not with pairs of reports.

Connected components are found by label propagation: every dense cell starts with its
own id as label. In each round it takes the smallest label among itself and its dense
neighbours, hands it on to the cell that its former label names, and moves on to the
label of the cell that the new one names. So labels cross a cluster in few rounds, however
long it is. Each round's labels are written as a table: the planner then knows their size.
A checkpoint would keep an estimate made from the rounds before, a number with twice as many
digits after every round. The loop runs until no label changes, never to a fixed cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_lake.functions.geo import grid_cell
from telemetry_lake.functions.positions import with_position
from telemetry_lake.operators.dedupe import dedupe_by_id
from telemetry_lake.session import new_work_dir

# Distances of cell ids between a cell and its eight neighbours, and itself.
OFFSETS = [dy * (1 << 32) + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _cell_id(lat: Column, lon: Column) -> Column:
    """A long that orders cells by (cell_lat, cell_lon) and is unique per cell."""
    return lat.cast("long") * F.lit(1 << 32) + (lon.cast("long") + F.lit(1 << 31))


def incident_reports(emergency: DataFrame, cells_per_degree: int = 10, dedupe: bool = True) -> DataFrame:
    e = emergency.where(F.col("incidentId").isNotNull() & F.col("type").isNotNull() & (F.col("type") != "None"))
    e = dedupe_by_id(e, "incidentId", "timestamp", "location") if dedupe else e
    e = with_position(e).where(F.col("latitude").isNotNull())
    return e.select("incidentId", "timestamp", "latitude", "longitude",
                    grid_cell(F.col("latitude"), cells_per_degree).alias("cell_lat"),
                    grid_cell(F.col("longitude"), cells_per_degree).alias("cell_lon"))


def _written(rows: DataFrame, path: str) -> DataFrame:
    """The rows, stored as a table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def next_labels(labels: DataFrame) -> DataFrame:
    """One round over (node, label): the new labels, and whether each one `changed`."""
    around = F.array(*[F.struct((F.col("node") + d).alias("node"), F.lit(d == 0).alias("own")) for d in OFFSETS])
    near = (labels.select(F.explode(around).alias("to"), "label").groupBy("to.node")
                  .agg(F.min("label").alias("step"), F.max(F.when(F.col("to.own"), F.col("label"))).alias("label"))
                  .where(F.col("label").isNotNull()))
    # The cell named by a label is offered what its followers found.
    named = F.struct(F.col("label").alias("node"), F.lit(None).cast("long").alias("label"))
    steps = (near.select(F.explode(F.array(F.struct("node", "label"), named)).alias("to"), "step").groupBy("to.node")
                 .agg(F.min("step").alias("step"), F.max("to.label").alias("label")))
    # Labels only ever fall and stay inside the component, so they end at its smallest cell.
    far = labels.select(F.col("node").alias("step"), F.col("label").alias("far"))
    return steps.join(far, "step").select("node", F.col("far").alias("label"),
                                          (F.col("far") < F.col("label")).alias("changed"))


def connected_cells(cells: DataFrame) -> DataFrame:
    """(cell_lat, cell_lon, cluster_id) for the given cells, cluster_id being the
    smallest cell id of the cell's 8-connected component."""
    folder = new_work_dir(cells.sparkSession, "clusters")
    nodes = _written(cells.select("cell_lat", "cell_lon", _cell_id(F.col("cell_lat"), F.col("cell_lon")).alias("node")),
                     f"{folder}/cells")
    labels, rounds, changed = nodes.select("node", F.col("node").alias("label")), 0, True
    while changed:
        rounds += 1
        updated = _written(next_labels(labels), f"{folder}/labels-{rounds}")
        labels, changed = updated.drop("changed"), not updated.where("changed").isEmpty()
    return nodes.join(labels, "node").select("cell_lat", "cell_lon", F.col("label").alias("cluster_id"))


def incident_clusters(emergency: DataFrame, cells_per_degree: int = 10, min_incidents: int = 3) -> DataFrame:
    """Clusters of dense cells with their incidents, reports, centre, extent and time
    span. The centre is the mean position of the cluster's reports."""
    reports = incident_reports(emergency, cells_per_degree)
    # Distinct incidents per cell do not depend on copies: counted from the raw rows.
    dense = (incident_reports(emergency, cells_per_degree, dedupe=False).groupBy("cell_lat", "cell_lon")
                    .agg(F.countDistinct("incidentId").alias("n"))
                    .where(F.col("n") >= min_incidents))
    cluster_of = connected_cells(dense)
    r = reports.join(cluster_of, ["cell_lat", "cell_lon"])
    scale = 1.0 / cells_per_degree
    return r.groupBy("cluster_id").agg(
        F.countDistinct("cell_lat", "cell_lon").alias("n_cells"),
        F.countDistinct("incidentId").alias("n_incidents"),
        F.count(F.lit(1)).alias("n_reports"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        (F.min("cell_lat") * scale).alias("min_lat"),
        ((F.max("cell_lat") + 1) * scale).alias("max_lat"),
        (F.min("cell_lon") * scale).alias("min_lon"),
        ((F.max("cell_lon") + 1) * scale).alias("max_lon"),
        F.min("timestamp").alias("first_report"),
        F.max("timestamp").alias("last_report"))
