"""reelscope: Spark jobs for media catalogues and their reviews.

The package turns crawled catalogue snapshots, review documents, user
ratings and item tags into serving tables: day-partitioned review loads,
word clouds, item-similarity tables (TF-IDF, embeddings with
random-projection hashing, matrix factorisation) and a merged catalogue.

Layout:

* ``functions`` - column expressions (id parsing, local days, numerals,
  season markers, white space), all native Spark SQL.
* ``operators`` - DataFrame-to-DataFrame building blocks (top-k, sparse and
  dense cosine pairs, segmentation, sessions, connected components,
  MinHash, ALS helpers).
* ``sources`` - readers and writers at the edges (Parquet tables, document
  exports, JDBC, day-partitioned warehouse tables).
* ``plans`` - the end-to-end jobs, each a function of DataFrames plus a
  ``(spark, tables_dir)`` entry point that reads the tables from a folder.
* ``streaming`` - Structured Streaming versions of the review load and of
  the running counts.
"""

__version__ = "0.1.0"
