"""threadlens: what online communities are talking about, computed with Spark.

The package reads forum comment feeds as tables or streams, selects a
community and a time window, cleans and tokenizes the text, removes stop
words, picks out likely nouns, and publishes the most frequent words of each
hour as Parquet or CSV that SQL can query.

Layout:

* ``functions``  column-to-column text and time expressions
* ``sources``    readers and writers (feed, landing CSV, staging, publishing)
* ``operators``  DataFrame-to-DataFrame steps (dedupe, filters, tagging, ranking)
* ``plans``      whole jobs and reports built from the operators
* ``streaming``  Structured Streaming versions of the hourly jobs
"""

__version__ = "0.1.0"
