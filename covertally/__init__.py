"""Zonal land-cover analytics as Spark DataFrame jobs.

Polygon layers (counties, analysis units, grid cells) and a classified raster
go in; pixel histograms, cover fractions, land-use areas per zone and cell,
comparisons with a legacy area inventory and exact polygon overlay acreages
come out.  Every step is a DataFrame transformation so that Catalyst plans it
and the work spreads over a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
