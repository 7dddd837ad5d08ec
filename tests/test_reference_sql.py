"""Each job against its reference SQL in DuckDB over the same tables."""

import pytest

from covertally.plans import audit_jobs as A
from covertally.plans import histogram_jobs as H
from covertally.plans import legacy_jobs as L
from covertally.plans import raster_jobs as R
from covertally.plans import vector_jobs as V
from tests.compare import compare, duck

CASES = [
    (H.drop_null_keys_job, H.DROP_NULL_KEYS_SQL),
    (H.drop_sentinels_job, H.DROP_SENTINELS_SQL),
    (H.counts_to_area_job, H.COUNTS_TO_AREA_SQL),
    (H.piece_totals_job, H.PIECE_TOTALS_SQL),
    (H.attach_totals_job, H.ATTACH_TOTALS_SQL),
    (H.attach_legend_job, H.ATTACH_LEGEND_SQL),
    (H.reclassify_job, H.RECLASSIFY_SQL),
    (H.fraction_job, H.FRACTION_SQL),
    (H.major_fractions_job, H.MAJOR_FRACTIONS_SQL),
    (H.class_fractions_job, H.CLASS_FRACTIONS_SQL),
    (H.major_crosstab_job, H.MAJOR_CROSSTAB_SQL),
    (H.class_crosstab_job, H.CLASS_CROSSTAB_SQL),
    (H.land_use_counts_job, H.LAND_USE_COUNTS_SQL),
    (H.land_use_crosstab_job, H.LAND_USE_CROSSTAB_SQL),
    (H.fill_absent_job, H.FILL_ABSENT_SQL),
    (H.presence_flags_job, H.PRESENCE_FLAGS_SQL),
    (H.order_report_job, H.ORDER_REPORT_SQL),
    (H.unit_cell_fractions_job, H.UNIT_CELL_FRACTIONS_SQL),
    (H.county_use_acres_job, H.COUNTY_USE_ACRES_SQL),
    (H.county_number_job, H.COUNTY_NUMBER_SQL),
    (H.label_skew_job, H.LABEL_SKEW_SQL),
    (H.zone_cell_areas_job, H.ZONE_CELL_AREAS_SQL),
    (L.legacy_area_load_job, L.LEGACY_AREA_LOAD_SQL),
    (L.normalize_ids_job, L.NORMALIZE_IDS_SQL),
    (L.acres_job, L.ACRES_SQL),
    (L.zone_sums_job, L.ZONE_SUMS_SQL),
    (L.grand_sums_job, L.GRAND_SUMS_SQL),
    (L.align_sources_job, L.ALIGN_SOURCES_SQL),
    (L.compare_zones_job, L.COMPARE_ZONES_SQL),
    (L.zone_area_differences_job, L.ZONE_AREA_DIFFERENCES_SQL),
    (L.stack_sources_job, L.STACK_SOURCES_SQL),
    (V.layer_extent_job, V.LAYER_EXTENT_SQL),
    (V.snap_extent_job, V.SNAP_EXTENT_SQL),
    (R.raster_pixels_job, R.RASTER_PIXELS_SQL),
    (R.align_raster_job, R.ALIGN_RASTER_SQL),
    (R.rasterize_job, R.RASTERIZE_SQL),
    (R.coverage_mask_job, R.COVERAGE_MASK_SQL),
    (R.zonal_histogram_job, R.ZONAL_HISTOGRAM_SQL),
    (R.apply_mask_job, R.APPLY_MASK_SQL),
    (R.joint_histogram_job, R.JOINT_HISTOGRAM_SQL),
    (A.histogram_quarantine_job, A.HISTOGRAM_QUARANTINE_SQL),
    (A.key_violations_job, A.KEY_VIOLATIONS_SQL),
    (A.tile_audit_job, A.TILE_AUDIT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, con, job, sql):
    compare(job(spark, tables), con, sql)
