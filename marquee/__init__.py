"""marquee: Spark-native analytics for movie ratings, player logs, cell-station logs,
web logs and text feeds, in batch and streaming form.

Every job is a plain function from DataFrames to a DataFrame, built from Spark SQL
expressions so that Catalyst can prune columns, push filters into Parquet scans and
plan partial aggregation. Readers and writers live at the edges (``sources``,
``sinks``); reusable expressions in ``functions``; generic relational building
blocks in ``operators``; the jobs themselves in ``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
