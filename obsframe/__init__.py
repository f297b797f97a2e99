"""Spark jobs for hourly weather readings.

Readings arrive as long files (time text, city, value) per measure. The
package validates and types them, attaches city attributes and zones, and
computes clear-day reports, statistics per hour, day, month or year, and
local-time rankings of the seasonal temperature range.

Subpackages:

- ``functions``: column expressions (time parsing, buckets, local time, vocabulary).
- ``sources``: readers for the Parquet tables and for CSV deliveries.
- ``operators``: composable DataFrame-to-DataFrame transformations.
- ``plans``: ready-to-run jobs over a data folder, one per report.
- ``streaming``: Structured Streaming versions of the incremental reports.
"""
