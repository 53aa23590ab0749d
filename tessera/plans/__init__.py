"""Whole jobs over a folder of tables, one function of ``(spark, data_dir)`` each.

Modules: ``text`` (corpus of lines), ``people`` (people records), ``keyvalue``
(key/value table), ``employees`` (salaries, JDBC), ``users`` (profile layouts),
``messages`` (message log) and ``streams`` (streaming jobs and sessions).
"""
