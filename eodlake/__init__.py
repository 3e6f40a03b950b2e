"""End-of-day equity analytics on Spark.

Subpackages:

* ``sources``: delivered line tables, CSV folders and zip archives.
* ``functions``: column expressions (parsing, rounding, exact means and sums).
* ``operators``: staging, marts, quality checks, audits, merged bars,
  series, sector and correlation analytics, learned models, reference SQL.
* ``plans``: named jobs of ``(spark, root)``, the published warehouse and reports.
* ``streaming``: file-stream ingestion and restartable keyed tables.
"""
