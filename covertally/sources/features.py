"""Polygon layers from GeoJSON text with one feature per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Properties that hold the label and the name of each layer's features.
NAMES = {"county": ("county", "county_name"), "unit": ("unit", "unit_name"), "cell": ("cell", None)}

_POLYGON = "array<array<array<double>>>"


def _points(polygon: Column) -> Column:
    """A polygon's rings of points, its first ring turned counter-clockwise and the others clockwise.

    The first vertex stays; a third coordinate is left out."""
    area = lambda r: F.aggregate(F.sequence(F.lit(1), F.size(r) - 1), F.lit(0.0), lambda total, i: total + (
        (F.get(r, i - 1)["x"] - F.get(r, F.lit(0))["x"]) * (F.get(r, i)["y"] - F.get(r, F.lit(0))["y"])
        - (F.get(r, i)["x"] - F.get(r, F.lit(0))["x"]) * (F.get(r, i - 1)["y"] - F.get(r, F.lit(0))["y"])))
    rings = F.transform(polygon, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))
    wrong = lambda r, i: F.when(F.size(r) < 3, False).when(i == 0, area(r) < 0).otherwise(area(r) > 0)
    return F.transform(rings, lambda r, i: F.when(wrong(r, i), F.reverse(r)).otherwise(r))


def feature_layers(lines: DataFrame, names: dict[str, tuple[str, str | None]] = NAMES) -> DataFrame:
    """(layer, id, label, name, rings) of features in the text column `value`.

    Each feature has the properties `layer` and `id` and those that `names` lists for
    its layer; their order does not matter, and null stays apart from ''. Geometries
    are polygons or multipolygons, and others fail the job, as does text that is not
    JSON. Blank lines are skipped."""
    fields = sorted({p for pair in names.values() for p in pair if p})
    schema = (f"properties struct<layer:string,id:bigint,{','.join(f'`{f}`:string' for f in fields)}>, "
              "geometry struct<type:string,coordinates:string>")
    f = lines.where("trim(value) <> ''").select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("f")).select("f.properties", "f.geometry")
    kind, text = F.col("geometry.type"), F.col("geometry.coordinates")
    polygons = F.when(kind == "Polygon", F.array(F.from_json(text, _POLYGON))).when(
        kind == "MultiPolygon", F.from_json(text, f"array<{_POLYGON}>")).otherwise(
        F.raise_error(F.concat(F.lit("not a polygon: "), F.coalesce(kind, F.lit("no geometry")))))

    def named(which: int) -> Column:
        value = F.lit(None).cast("string")
        for layer, pair in names.items():
            if pair[which]:
                value = F.when(F.col("properties.layer") == layer, F.col("properties")[pair[which]]).otherwise(value)
        return value

    rows = f.select(F.col("properties.layer").alias("layer"), F.col("properties.id").alias("id"),
                    named(0).alias("label"), named(1).alias("name"), polygons.alias("polygons"))
    return rows.select("layer", "id", "label", "name", F.flatten(F.transform("polygons", _points)).alias("rings"))
