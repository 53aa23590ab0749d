"""tessera: text, table and stream analytics written as Spark DataFrame jobs.

The package is organised by capability:

* ``tessera.functions`` - column expressions (tokenising, UTF-16 length, JSON fields, labels).
* ``tessera.sources`` - readers for tables, text, JSON, CSV, Parquet, JDBC and the catalog.
* ``tessera.sinks`` - writers for text, JSON, Parquet layouts, catalog tables, JDBC and stream tables.
* ``tessera.operators`` - DataFrame-to-DataFrame transforms (word counts, line profiles,
  mergeable aggregates, sketches, sessions, caller-supplied functions).
* ``tessera.streaming`` - Structured Streaming sources and queries.
* ``tessera.plans`` - whole jobs over a folder of tables, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
