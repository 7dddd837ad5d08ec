"""Readers of folders and features, the moved raster, and the reports that compare maps and sources."""

import json
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from covertally.operators import legacy as L
from covertally.plans import legacy_jobs, raster_jobs, vector_jobs
from covertally.sources.features import feature_layers
from covertally.sources.tables import SCHEMAS, Tables
from tests import fixtures as X


def test_a_folder_of_files_gives_the_rows_of_the_lines_table(spark, tmp_path):
    lines = [*X.LEGACY_LINES, "160,9_21,too,few", " 160,9_21,1e3,,,,,yes,off,,"]
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "other.txt").write_text("zone,cell\n1,2\n")
    rows = [(f"f{k}", i, line) for k in range(2) for i, line in enumerate(lines, 1)]
    expected = L.legacy_area_load(spark.createDataFrame(rows, SCHEMAS["legacy_lines"])).collect()
    got = legacy_jobs.legacy_folder_load(spark, f"{tmp_path}/*.csv").collect()
    assert len(got) == 6
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_features_become_oriented_layers(spark):
    square, hole = [[0, 0], [0, 10, 7], [10, 10], [10, 0], [0, 0]], [[2, 2], [4, 2], [4, 4], [2, 2]]
    feature = lambda kind, coordinates, **properties: json.dumps(
        {"geometry": {"coordinates": coordinates, "type": kind}, "properties": properties, "type": "Feature"}, ensure_ascii=False)
    lines = [feature("Polygon", [square, hole], county="001", county_name="Ñ  a", layer="county", id=1), "  ",
             feature("MultiPolygon", [[square], [hole[::-1]]], unit=None, id=2, unit_name="", layer="unit"),
             feature("Polygon", [[[0.1, 1e7], [1, 1e7], [1, 10000001.5], [0.1, 1e7]]], layer="cell", id=3, cell="1_2")]
    got = {r.id: r for r in feature_layers(spark.createDataFrame([(x,) for x in lines], "value string")).collect()}
    point = lambda ring: [(p[0], p[1]) for p in ring]
    rings = {i: [point(r) for r in row.rings] for i, row in got.items()}
    assert (got[1].label, got[1].name, got[2].label, got[2].name, got[3].label, got[3].name) == ("001", "Ñ  a", None, "", "1_2", None)
    assert rings[1] == [point(square[::-1]), point(hole[::-1])]
    assert rings[2] == [point(square[::-1]), point(hole)]
    assert rings[3] == [[(0.1, 1e7), (1.0, 1e7), (1.0, 10000001.5), (0.1, 1e7)]]
    with pytest.raises(Exception, match="not a polygon"):
        feature_layers(spark.createDataFrame([(feature("Point", [1, 2], layer="cell", id=1),)], "value string")).collect()


def test_legacy_audit_names_every_problem(spark):
    header = "zone,cell,total_m2,ag_m2,urban_m2,nv_m2,water_m2,has_ag,has_urban,has_nv,has_water"
    files = {"r/zone_04501.csv": ["04501,1_1,1000,500,0,500,0,1,0,1,0", "4501,2_2,100,900,100.5,0,0,1,1,0,0", "16001,3_3,9,0,0,0,0,0,0,0,0"],
             "zone_16001.csv": [" 4501 , 1_1 ,1000,,0,500,0,1,0,0,0", "16001,4_4,100,900,100,0,0,t,t,f,f"]}
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate([header, *lines], 1)]
    got = {tuple(r) for r in L.area_audit(L.legacy_rows(spark.createDataFrame(rows, SCHEMAS["legacy_lines"]))).collect()}
    one, two = files
    assert got == {(one, "04501", "1_1", "repeated", 1), (two, "04501", "1_1", "repeated", 1), (two, "04501", "1_1", "wrong file", 1),
                   (two, "04501", "1_1", "missing value", 1), (two, "04501", "1_1", "flag mismatch", 1),
                   (one, "04501", "2_2", "uses exceed total", 1), (one, "16001", "3_3", "wrong file", 1)}


def test_cover_change_and_gaps(spark):
    schema = "zone string, total_m2 bigint, ag_m2 bigint, nv_m2 bigint, urban_m2 bigint, water_m2 bigint, wetlands_m2 bigint"
    old = spark.createDataFrame([("a", 100, 29, 0, 0, 0, 0), ("a", 100, 0, 50, 0, 0, 0), ("b", 0, 0, 0, 0, 0, 0), (None, 9, 9, 0, 0, 0, 0)], schema)
    new = spark.createDataFrame([("a", 8, 1, 0, 0, 0, 0), ("c", 5, 0, 0, 0, 5, 0)], schema)
    got = {(r.zone, r.land_use): tuple(r)[2:] for r in raster_jobs.zone_cover_change(old, new).collect()}
    assert len(got) == 15
    d = Decimal
    assert got["a", "Ag"] == (29, 1, d("0.15"), d("0.13"), d("-0.02"))
    assert got["b", "Ag"] == (0, None, None, None, None) and got["c", "Water"] == (None, 5, None, d("1.00"), None)
    check = spark.createDataFrame([("a", 100, d("101.0")), ("b", 100, d("101.1")), ("c", None, d("0.1")), ("d", 0, None)],
                                  "zone string, vector_acres bigint, raster_acres decimal(12,1)")
    gaps = {r.zone: (r.gap_acres, r.within_tolerance) for r in raster_jobs.zone_raster_vector_gap(check).collect()}
    assert gaps == {"a": (d("1.0"), True), "b": (d("1.1"), False), "c": (d("0.1"), False), "d": (d("0.0"), True)}


def test_crop_report_counts_every_pixel_and_needs_its_legend(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t = Tables(spark, folder)
    report = raster_jobs.crop_fraction_report_job(spark, folder)
    hist = raster_jobs.zonal_histogram(t).where("code is not null").agg(F.sum("n")).first()[0]
    assert report.agg(F.sum("n")).first()[0] == hist  # the document lists all values from 0 to 255
    assert report.agg(F.max("fraction")).first()[0] <= 1
    with pytest.raises(ValueError, match="no attribute document"):
        raster_jobs.crop_fraction_report_job(spark, folder, "absent.xml")


def test_cells_are_split_among_zones_without_loss(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    areas = vector_jobs.cell_zone_overlay_job(spark, t.dir)
    per_zone = {(r.unit, r.county): r.a for r in areas.groupBy("unit", "county").agg(F.sum("area_m2").alias("a")).collect()}
    overlay = vector_jobs.overlay_area(spark, t.dir).where("unit is not null").groupBy("unit", "county").agg(F.sum("area_m2").alias("a"))
    whole = {(r.unit, r.county): r.a for r in overlay.collect()}
    assert per_zone and all(area <= whole[key] + 1 for key, area in per_zone.items())
    labels = vector_jobs.zone_labels_job(spark, t.dir)
    assert labels.where("unit is null and (zone is not null or label is not null)").count() == 0
    assert labels.count() == vector_jobs.intersects_join_job(spark, t.dir).count()
