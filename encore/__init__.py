"""encore: listening analytics and artist recommendation on Apache Spark.

The package turns a raw play-count log into dense integer ids, scaled ratings
and an artist catalog; computes popularity, support and keyword statistics;
trains an explicit-feedback ALS recommender and ranks artists for every
listener; and keeps ratings, playlists and models current from batch or
streaming feedback.

Layout:

* ``sources``   - declared schemas, table readers, CSV/text/JSON round trips,
                  and the versioned publishing of written tables.
* ``functions`` - column expressions (hashing, word splitting, scaling,
                  stand-in scores) and the one vectorized UDF (ASCII folding).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - the jobs: each takes ``(spark, data_dir)`` and returns a
                  DataFrame, writing its tables beside the other outputs.
* ``streaming`` - Structured Streaming versions of the feedback jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
