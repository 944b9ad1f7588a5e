"""Whole jobs and reports, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write (landing, staging, publishing) put their output under the
shared folder named by ``spark.checkpoint.dir`` and return what they read
back from storage.
"""
