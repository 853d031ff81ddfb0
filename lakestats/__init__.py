"""lakestats: athlete result statistics on Spark, in batch and as a stream.

The package turns raw athlete biographies and competition results into
cleaned layers (bronze, silver, gold), enriched statistics, medal tables and
data-quality reports. Every operator takes and returns Spark DataFrames and
runs distributed; nothing data-sized is collected to the driver.

Layout:

* ``functions``  column expressions (number parsing, text cleaning, labels,
  JSON message decoding, birth text, finishing positions)
* ``sources``    readers for tables, layers, landing CSV text, topics, JDBC
* ``sinks``      writers for layers, topics, JDBC, keyed folder tables
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      the batch layer steps and the table-to-topic feeder
* ``streaming``  Structured Streaming jobs over a message topic
* ``jobs``       one function per report or job, ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
