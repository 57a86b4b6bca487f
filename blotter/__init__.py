"""blotter: batch and streaming analytics over police incident reports on Spark.

The package turns raw incident extracts and their lookup tables (police
stations, the modus operandi code list, census and income by ZIP code) into
typed tables, quality reports and analytical reports.  Everything is expressed
as Spark DataFrame plans, so the same code runs on a laptop and on a cluster.

Layout:

* ``blotter.functions``  column expressions (parsing, labels, distances)
* ``blotter.operators``  reusable DataFrame operators (rates, top-k, lookups)
* ``blotter.sources``    readers and writers for the raw and stored tables
* ``blotter.plans``      the reports, one function per report
* ``blotter.streaming``  incremental versions of ingest and reports
* ``blotter.jobs``       runnable jobs that take ``(spark, root)``
"""

__version__ = "0.1.0"
