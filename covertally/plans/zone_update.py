"""The whole zone update as one job: load the legacy inventory, derive the
zone-cell areas, export them per zone, store the grand totals and the zone
directory, and return the per-zone comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covertally.operators import legacy as L
from covertally.plans.histogram_jobs import zone_cell_areas
from covertally.plans.io_jobs import export_zones
from covertally.plans.vector_jobs import DEFAULT_STATE, overlay_area, zone_directory
from covertally.sources.catalog import publish, storage_root
from covertally.sources.tables import Tables


def zone_area_update_job(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Run every step; each stored output replaces its earlier version in full."""
    t = Tables(spark, tables_dir)
    root = storage_root(spark)
    publish(L.legacy_quarantine(t.legacy_lines), root, "legacy_quarantine")
    legacy = publish(L.legacy_area_load(t.legacy_lines), root, "legacy_areas")
    derived = publish(zone_cell_areas(spark, tables_dir), root, "zone_cell_areas", sort_by=["zone", "cell"])
    export_zones(spark, derived).count()
    publish(L.compare_totals(legacy, derived), root, "area_totals")
    overlay = publish(overlay_area(spark, tables_dir), root, "overlay_areas")
    publish(zone_directory(overlay, state), root, "zone_directory")
    return L.compare_zones(legacy, derived)
