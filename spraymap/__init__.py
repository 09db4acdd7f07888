"""spraymap: PySpark jobs for collections of geotagged photos of graffiti tags.

The library loads photo folders (or metadata exports) into a table of points,
builds the tag colour dictionary, selects points by tag and map viewport,
spreads out photos taken at the same spot, debounces map movements and
produces marker, card and report tables for a map front end.

Every public function takes and returns Spark DataFrames (or Columns) and runs
on the cluster; no point data is collected to the driver.
"""

from spraymap.schema import POINTS_SCHEMA, POINT_COLUMNS

__all__ = ["POINTS_SCHEMA", "POINT_COLUMNS"]
