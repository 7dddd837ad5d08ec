"""Whole jobs on small tables whose answers are worked out by hand."""

from decimal import Decimal

import pytest

from covertally.plans import histogram_jobs, io_jobs, raster_jobs, vector_jobs
from covertally.plans.zone_update import zone_area_update_job
from covertally.sources.catalog import current, read_published, storage_root
from covertally.sources.exports import read_report_as_text
from covertally.sources.tables import SCHEMAS
from tests import fixtures

WEST, SOUTH = -2361585, 1240215


def _box(x0, y0, x1, y1):
    """One ring, given in pixels of the lattice."""
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    return [fixtures.ring(*((WEST + 30 * x, SOUTH + 30 * y) for x, y in corners))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Counties 001 and 013 side by side; unit 045 covers all but the last columns, which unit 160 has.

    A third unit only grazes county 013 in 9 square metres.
    """
    out = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "cover_hist": fixtures.hist(spark), "cover_legend": fixtures.legend(spark), "use_groups": fixtures.use_groups(spark),
        "legacy_lines": fixtures.legacy_lines(spark),
        "county_shapes": [(1, "Aster", "001", _box(0, 0, 4, 8)), (2, "Birch", "013", _box(4, 0, 8, 8))],
        "unit_shapes": [(1, "045", "Low Field", _box(0, 0, 6, 8)), (2, "160", "High Field", _box(6, 0, 8, 8)),
                        (3, "300", "Far Field", _box(7.9, 7.9, 9, 9))],
        "cell_shapes": [(1, "1_1", _box(0, 0, 8, 4)), (2, "2_1", _box(0, 4, 8, 8))],
        # Left to right in every pixel row: four of crops, two of open water, two developed. One tile is stored twice.
        "raster_tiles": [(r, c, 4, ([82] * 4 if c == 0 else [11, 11, 21, 21]) * 4) for r, c in
                         [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1), (9, 9)]],
    }
    for name, rows in tables.items():
        table = spark.createDataFrame(rows, SCHEMAS[name]) if isinstance(rows, list) else rows
        table.write.parquet(f"{out}/{name}.parquet")
    return out


def test_distinct_values_are_those_of_the_results(spark, folder):
    got = {}
    for kind, value in histogram_jobs.distinct_values_job(spark, folder).collect():
        got.setdefault(kind, []).append(value)
    assert sorted(got["zone"]) == ["04501", "04507", "16058"]
    assert sorted(got["major"]) == sorted({major for _, major, _, _ in fixtures.LEGEND_ROWS})
    assert sorted(got["land_use"]) == ["Ag", "NV", "Urban", "Water", "Wetlands"]
    assert len(got["class"]) == 10 and "Mixed Forest" not in got["class"]


def test_overlays_below_one_acre_are_dropped(spark, folder):
    rows = vector_jobs.drop_slivers_job(spark, folder).collect()
    # 32 pixels of 900 square metres are 7.1 acres, 16 are 3.6.
    assert {(r["county"], r["unit"], round(r["area_m2"]), r["acres"]) for r in rows} == {
        ("001", "045", 28800, 7), ("013", "045", 14400, 4), ("013", "160", 14400, 4)}


def test_zone_directory_names_every_overlap(spark, folder):
    rows = vector_jobs.zone_directory_job(spark, folder).collect()
    assert {(r["zone"], r["unit_name"], r["county_name"], r["county_number"], r["acres"]) for r in rows} == {
        ("04501", "Low Field", "Aster", "01", 7), ("04507", "Low Field", "Birch", "07", 4),
        ("16007", "High Field", "Birch", "07", 4)}
    assert read_published(spark, storage_root(spark), "overlay_areas").count() >= 3


def test_raster_areas_per_zone_and_cell(spark, folder):
    rows = raster_jobs.raster_zone_areas_job(spark, folder).collect()
    got = {(r["zone"], r["cell"]): (int(r["total_m2"]), int(r["ag_m2"]), int(r["urban_m2"]), int(r["water_m2"])) for r in rows}
    assert got == {(zone, cell): areas for cell in ("1_1", "2_1") for zone, areas in {
        "04501": (14400, 14400, 0, 0), "04507": (7200, 0, 0, 7200), "16007": (7200, 0, 7200, 0)}.items()}


def test_vector_and_raster_acres_side_by_side(spark, folder):
    rows = raster_jobs.vector_raster_zone_check_job(spark, folder).collect()
    assert {(r["zone"], r["vector_acres"], round(float(r["raster_acres"]), 1)) for r in rows} == {
        ("04501", 7, 7.1), ("04507", 4, 3.6), ("16007", 4, 3.6)}


def test_fraction_reports_and_their_files(spark, folder):
    rows = io_jobs.cover_fraction_reports_job(spark, folder).where("cell = '10_20' and unit = '045' and county = '001'")
    assert {(r["level"], r["category"], r["n"], r["fraction"]) for r in rows.collect()} == {
        (level, name, n, Decimal(share)) for level, names in {
            "major": ("Water", "Developed", "Planted/Cultivated"),
            "class": ("Open Water", "Developed, Open Space", "Cultivated Crops")}.items()
        for name, n, share in zip(names, (29, 71, 100), ("0.15", "0.36", "0.50"), strict=True)}
    _, path, _ = current(spark, storage_root(spark), "class_fractions_long")
    lines = read_report_as_text(spark, path, ["cell", "unit", "category", "fraction"]).collect()
    assert ("10_20", "045", "Developed, Open Space", "0.36") in [tuple(r) for r in lines]
    assert [tuple(r)[:3] for r in lines] == sorted(tuple(r)[:3] for r in lines)


def test_zone_update_stores_every_output(spark, folder):
    rows = {r["zone"]: r for r in zone_area_update_job(spark, folder).collect()}
    assert set(rows) == {"04501", "00101", "04507", "16058"}
    # 200,000 square metres are 49.4 acres; 200 pixels are 44.5.
    assert (round(float(rows["04501"]["legacy_total"]), 1), round(float(rows["04501"]["derived_total"]), 1)) == (49.4, 44.5)
    assert float(rows["04507"]["legacy_total"]) == 0
    root = storage_root(spark)
    assert read_published(spark, root, "zone_directory").count() == 3
    assert read_published(spark, root, "area_totals").count() == 2
    assert read_published(spark, root, "legacy_areas").count() == 2


def test_tiles_outside_the_region_are_skipped_in_the_scan(spark, folder, capsys):
    raster_jobs.align_raster_job(spark, folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(tile_row" in plan and "LessThanOrEqual(tile_col" in plan
