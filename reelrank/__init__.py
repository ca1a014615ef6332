"""reelrank: movie ratings analytics and recommendation as Spark DataFrame jobs.

The package turns raw catalogue, rating, tag and link exports into cleaned
(silver) and aggregated (gold) tables, and answers whole tables of
recommendation requests with popularity, TF-IDF content similarity,
item-based collaborative filtering, vector search and a weighted hybrid,
together with title matching and offline evaluation.

Layout:

* ``sources``   -- reading raw exports and reading/writing layer tables.
* ``functions`` -- column expressions and reusable DataFrame building blocks.
* ``operators`` -- the cleaning, metric, recommendation and evaluation operators.
* ``plans``     -- end-to-end jobs that read a folder of tables and return a result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
