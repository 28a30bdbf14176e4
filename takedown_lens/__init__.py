"""Spark analytics for content-takedown enforcement reporting.

Analysts upload workbooks of pirated links found during sports broadcasts.
This package loads the extracted sheet rows into one cleaned findings table
and computes the removal rates, audience figures, rankings, trends and
report tables that enforcement teams track, as composable DataFrame
functions that run unchanged from a laptop to a large cluster.

Layout:

* ``functions``  -- column expressions (text cleaning, number and time parsing)
* ``sources``    -- raw table readers, workbook admission, ingest and export
* ``operators``  -- filters, KPIs, breakdowns, rankings, trends, scorecards
* ``plans``      -- composed view refreshes and the report table set
* ``streaming``  -- Structured Streaming ingest and live aggregates
"""

__version__ = "0.1.0"
