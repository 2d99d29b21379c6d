"""Sales lakehouse on PySpark.

Raw sale lines (Bronze) are cleaned into a typed, date-partitioned Silver table,
rolled up into daily KPIs (Gold) and reported on. Landing files (CSV and JSON
lines) are parsed and loaded exactly once, in batch or as a stream.

Sub-packages:

* ``functions``  - column expressions (dates, times, money).
* ``operators``  - DataFrame -> DataFrame transformations (cleansing, KPIs,
  reports, quality checks).
* ``sources``    - readers for the input tables and the landing files.
* ``plans``      - jobs that read tables, run operators and write layers.
* ``streaming``  - the on-arrival load and stream monitors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
