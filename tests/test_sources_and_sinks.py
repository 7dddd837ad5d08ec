import tempfile

from pyspark.sql import functions as F

from covertally.operators import audits as A
from covertally.plans.io_jobs import ZONE_CELL_SCHEMA
from covertally.sources.attributes import attribute_legend
from covertally.sources.catalog import publish, read_published
from covertally.sources.exports import read_per_zone, write_per_zone
from covertally.sources.tables import SCHEMAS
from tests import fixtures as X


def test_attribute_legend_reads_fifth_field(spark):
    # Made-up attribute table with an entity, an empty name and a short row.
    xml = ('<PAMDataset><Row index="0"><F>1</F><F>2</F><F>3</F><F>4</F><F>Greens &quot;early&quot; &amp; co</F>'
           '<F>255</F></Row><Row index="1"><F>0</F><F>1</F><F>2</F><F>3</F><F></F><F>255</F></Row>'
           '<Row index="2"><F>0</F><F>1</F><F>2</F></Row></PAMDataset>')
    df = spark.createDataFrame([("doc", xml)], SCHEMAS["raster_attrs"])
    got = sorted((r.value, r.label) for r in attribute_legend(df).collect())
    assert got == [(0, 'Greens "early" & co'), (1, ""), (2, None)]


def test_publish_replaces_whole_table(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    publish(spark.range(5).toDF("a"), root, "t")
    publish(spark.range(3).toDF("a"), root, "t")
    assert read_published(spark, root, "t").count() == 3


def test_per_zone_export_one_file_per_zone_in_cell_order(spark):
    rows = [("04501", "9_1"), ("04501", "10_2"), ("00101", "1_1"), (None, "x")]
    df = spark.createDataFrame(
        [(z, c, 900, 0, 0, 900, 0, 0, 0, 0, 1, 0, 0) for z, c in rows], ZONE_CELL_SCHEMA)
    root = tempfile.mkdtemp(prefix="zones-")
    path = write_per_zone(df, root, "zones")
    back = read_per_zone(spark, path, ZONE_CELL_SCHEMA)
    files = back.select(F.input_file_name().alias("f"), "zone", "cell").collect()
    per_zone = {}
    for r in files:
        per_zone.setdefault(r.zone, set()).add(r.f)
    assert set(per_zone) == {"04501", "00101"}
    assert all(len(v) == 1 for v in per_zone.values())
    f = spark.read.text(next(iter(per_zone["04501"]))).collect()
    assert f[0].value.startswith("zone,cell,total_m2")
    assert [line.value.split(",")[1] for line in f[1:]] == ["10_2", "9_1"]


def test_tile_problems(spark):
    tiles = spark.createDataFrame(
        [(0, 0, 2, [1, 2, 3, 4]), (0, 0, 2, [1, 2, 3, 4]), (0, 2, 2, [0, 0, 0, 0]), (1, 1, 2, [1, 2, 3]),
         (2, 0, 2, [1, 1, 1, 1])],
        SCHEMAS["raster_tiles"])
    got = {(r.tile_row, r.tile_col, r.problem) for r in A.tile_problems(tiles).collect()}
    assert got == {(0, 0, "repeated"), (0, 2, "no data"), (1, 1, "bad length"), (0, 1, "missing"),
                   (1, 0, "missing"), (1, 2, "missing"), (2, 1, "missing"), (2, 2, "missing")}


def test_quarantine_reasons_always_listed(spark):
    flagged = A.histogram_reasons(X.hist(spark), X.legend(spark))
    got = {r.reason: (r.rows, r.pixels) for r in A.quarantine_summary(flagged).collect()}
    assert got == {"null key": (3, 14), "placeholder label": (4, 19), "null code": (1, 1),
                   "unknown code": (0, 0), "bad count": (0, 0)}


def test_report_round_trip_keeps_empty_text_apart_from_null(spark):
    from covertally.sources.exports import read_report_as_text, write_report

    df = spark.createDataFrame([("045", "", "0.00"), ("1_2", None, "1.00"), ("a,b", 'q"x', "0.15")],
                               "cell string, unit string, fraction string")
    root = tempfile.mkdtemp(prefix="report-")
    path = write_report(df, root, "r", ["cell", "unit", "fraction"])
    first = spark.read.text(path).collect()
    assert any(r.value == "cell,unit,fraction" for r in first)
    back = sorted(map(tuple, read_report_as_text(spark, path, ["cell", "unit", "fraction"]).collect()), key=repr)
    assert back == sorted(map(tuple, df.collect()), key=repr)
