"""postlens: Spark-native analytics for collected social posts and follower graphs.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``   read post archives, landed chunk files and the stored tables;
* ``functions`` column expressions (term matching, facet keys, tokens, JSON, dates);
* ``operators`` filters, aggregations, rankings and set differences over posts,
  timelines and follower edges;
* ``sinks``     table maintenance (append, reload, insert-unique, upsert,
  backup/restore) and file writers (text, JSON-array chunks, rolling files);
* ``streaming`` Structured Streaming jobs that follow a landing folder;
* ``plans``     runnable jobs that read a folder of tables and compose the above.
"""

__version__ = "0.1.0"
