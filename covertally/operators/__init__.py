"""DataFrame-to-DataFrame operators: histogram reports, legacy areas,
polygons, rasters and data checks."""
