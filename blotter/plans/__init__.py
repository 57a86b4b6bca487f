"""The reports, each a function from DataFrames to a lazy DataFrame.

* ``reports``   victim age groups, closure rankings, income per person, weapon incidents by division
* ``profiles``  counts, rankings, shares and trends by area, time and crime type
* ``codes``     the modus operandi code list and the codes on incidents
* ``geo``       station distances, nearest stations, distance bands and hot spots
* ``quality``   duplicates, conflicts, coverage, validation, quarantine and table audits
* ``approx``    sketches, quantile summaries and samples
* ``ingest``    raw files to stored tables, partitioned stores, keyed merges, the report run
* ``models``    clustering, classifiers, age imputation and a volume forecast
* ``views``     single-step views of the raw tables

``sql_text`` holds DuckDB-dialect building blocks used to state several reports' results as
plain SQL for cross-checking.
"""
