"""Spark-native analytics for a daily, per-location epidemic panel.

The package turns landed CSV deliveries and landed panel rows into typed
tables, ranks locations, days and continents, samples trends, shapes chart
datasets and exports CSV extracts.  Every analysis is a DataFrame
transformation built from Spark's own expressions, so the same code runs on a
laptop or on a cluster.

Layout:

* ``functions`` - column expressions (date text, CSV line splitting, numbers).
* ``sources``   - reading landed tables, parsing the feed, CSV extracts and
  stored tables with safe publish and resumable appends.
* ``operators`` - reusable ranking, collapsing and sketching operators.
* ``plans``     - the reports, chart datasets and panel analytics.
* ``streaming`` - Structured Streaming forms of the load and the monitors.
* ``queries``   - one function per named analysis, taking a session and the
  folder that holds the tables.
"""

__version__ = "0.1.0"
