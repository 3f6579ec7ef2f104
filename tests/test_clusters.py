"""Hotspot clusters against a brute-force flood fill over made-up incident positions
and over the test tables."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from telemetry_lake.feeds import feed
from telemetry_lake.operators import clusters

from .conftest import tables_dir


def flood_fill(cells: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
    label, todo = {}, sorted(cells)
    for start in todo:
        if start in label:
            continue
        comp, stack = [], [start]
        label[start] = -1
        while stack:
            c = stack.pop()
            comp.append(c)
            for dy in (-1, 0, 1):
                for dx in (-1, 0, 1):
                    n = (c[0] + dy, c[1] + dx)
                    if n in cells and n not in label:
                        label[n] = -1
                        stack.append(n)
        for c in comp:
            label[c] = min(comp)
    return label


def _emergency(spark, points):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(f"r{i}", "d", f"inc{i}", "Fire", t0 + dt.timedelta(minutes=i), f"[{lat},{lon}]", "Active", "made up")
            for i, (lat, lon) in enumerate(points)]
    return spark.createDataFrame(rows, feed("emergency").landed_schema())


def _components(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r.cluster_id, set()).add((r.cell_lat, r.cell_lon))
    return sorted(sorted(g) for g in groups.values())


def test_made_up_cells_match_flood_fill(spark):
    # Made-up positions: an L-shaped run of cells, a diagonal pair, and a lone cell.
    cells = [(0, 0), (0, 1), (0, 2), (1, 2), (2, 2), (5, 5), (6, 6), (9, 0), (3, 7), (4, 8), (5, 9), (4, 10)]
    got = _components(clusters.connected_cells(spark.createDataFrame(cells, "cell_lat int, cell_lon int")))
    want = {}
    for c, lab in flood_fill(set(cells)).items():
        want.setdefault(lab, set()).add(c)
    assert got == sorted(sorted(g) for g in want.values())


def test_clusters_on_tables_cover_dense_cells(spark):
    e = spark.read.parquet(f"{tables_dir('sf0.01')}/emergency_data.parquet")
    reports = clusters.incident_reports(e)
    counts = {}
    for r in reports.select("cell_lat", "cell_lon", "incidentId").distinct().collect():
        counts[(r.cell_lat, r.cell_lon)] = counts.get((r.cell_lat, r.cell_lon), 0) + 1
    dense = {c for c, n in counts.items() if n >= 3}
    out = clusters.incident_clusters(e).collect()
    assert sum(r.n_cells for r in out) == len(dense)
    flood = flood_fill(dense)
    assert len(out) == len(set(flood.values()))
    assert all(r.n_incidents >= 3 and r.min_lat <= r.center_lat <= r.max_lat for r in out)


def test_points_make_expected_clusters(spark):
    # Made-up incidents: three in each of two touching cells, three in a far cell,
    # and two in a cell that stays below the density threshold.
    pts = [(34.01, -118.01)] * 3 + [(34.11, -118.01)] * 3 + [(35.55, -117.55)] * 3 + [(30.05, -110.05)] * 2
    out = sorted(clusters.incident_clusters(_emergency(spark, pts)).collect(), key=lambda r: -r.n_cells)
    assert [(r.n_cells, r.n_incidents, r.n_reports) for r in out] == [(2, 6, 6), (1, 3, 3)]


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    # A made-up diagonal chain of cells takes several rounds. Estimates that multiply from
    # round to round end up with so many digits that they fill the memory.
    cells = spark.range(400).selectExpr("cast(id as int) as cell_lat", "cast(id as int) as cell_lon")
    found = clusters.connected_cells(cells)
    assert [(r.cluster_id, r.n) for r in found.groupBy("cluster_id").agg(F.count("*").alias("n")).collect()] == [(1 << 31, 400)]
    found.explain("cost")
    sizes = re.findall(r"sizeInBytes=([\d.]+) (\w+)|sizeInBytes", capsys.readouterr().out)
    assert sizes and all(unit in ("B", "KiB", "MiB", "GiB") for _, unit in sizes)
