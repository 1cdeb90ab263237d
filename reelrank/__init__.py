"""reelrank: collaborative-filtering analytics on Spark.

Load user-movie ratings, clean and split them, fit non-negative matrix
factorisation with MLlib, score pairs, rank every user's top movies, measure
the model (RMSE, Precision@k, NDCG@k) and deliver recommendations as keyed
JSON messages, in bulk or in answer to a stream of requests.

Every function takes and returns Spark DataFrames; nothing row-shaped passes
through the driver.  Subpackages:

* ``functions`` - column expressions (request decoding, JSON encoding, dot
  products, title and tag parsing, rating predicates).
* ``sources``   - readers and writers (ratings CSV, request topic, message
  sinks, model directories, versioned recommendation tables).
* ``operators`` - relational building blocks (cleaning, splitting, top-k
  scoring, ranking metrics, ALS fitting, catalog and request analytics).
* ``plans``     - end-to-end batch jobs over a folder of tables.
* ``streaming`` - Structured Streaming serving and request monitoring.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
