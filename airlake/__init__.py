"""airlake: Spark-native cleaning, enrichment and analysis of air-quality and weather station data.

The package is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column`` functions:

* ``airlake.functions``  column expressions (text cleaners, timestamp parsers, calendar helpers)
* ``airlake.operators``  table transforms: filters, joins, aggregates, business questions
* ``airlake.sources``    readers: CSV exports, Parquet lakes, catalog tables, the weather API
* ``airlake.sinks``      writers: partitioned Parquet, skip-existing appends, overwrites, the JDBC copy
* ``airlake.plans``      batch jobs that chain the above (ETL, enrichment backfill, analysis runs)
* ``airlake.streaming``  Structured Streaming jobs (resumable CSV load, payload enrichment)
"""

__version__ = "0.1.0"
