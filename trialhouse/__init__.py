"""Spark warehouse for clinical-trial registry exports.

Registry exports land as raw text: one row per delivered record, every field a
string, missing values written as markers such as ``NA``.  This package turns
them into a tested dimensional model (study types, phases, conditions,
interventions, countries, trials and their link tables), publishes it
incrementally, and answers the analytical questions asked of it.

Layout:

* ``functions`` -- column expressions: missing markers, hash keys, date
  layouts, list items, enrollment rounding, condition rules, identifiers.
* ``sources`` -- readers and writers: Parquet tables, CSV folders, JSON
  feeds, JDBC, and the working folders a job writes to.
* ``operators`` -- DataFrame-to-DataFrame transforms: cleaning, the
  dimensional model, trial versions, quality checks and reports.
* ``plans`` -- jobs over a folder of source tables: the warehouse build, its
  incremental variants and every named query.
* ``streaming`` -- Structured Streaming versions of the publish job and of
  the condition counts.
"""
