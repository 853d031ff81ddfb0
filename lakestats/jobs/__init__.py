"""One function per report or job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Every function returns a DataFrame; jobs that write layers, topics or keyed
tables do so under the session's shared working folder and return what they
wrote.
"""
