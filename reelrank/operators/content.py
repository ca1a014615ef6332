"""TF-IDF content similarity.

Documents are the labelled content texts of eligible movies.  Weights follow
the smooth-IDF, L2-normalised TF-IDF definition:
``idf = ln((1 + N) / (1 + df)) + 1`` and ``w = tf * idf / ||tf * idf||``.
Terms are maximal runs of two or more word characters of the lower-cased
text, minus a caller-supplied stop-word list.

Every document shares the template labels ("title", "genres", ...), so
nearly all pairs share a term; blocks of whole vectors are compared instead
of joining on terms (see ``functions.similarity``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.similarity import block_neighbors, top_neighbors

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


# Spark ML's default English stop-word list, in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her "
    "hers herself it its itself they them their theirs themselves what which who whom this that these "
    "those am is are was were be been being have has had having do does did doing a an the and but if "
    "or because as until while of at by for with about against between into through during before after "
    "above below to from up down in out on off over under again further then once here there when where "
    "why how all any both each few more most other some such no nor not only own same so than too very "
    "s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd "
    "they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't "
    "weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't "
    "couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's would"
).split()


def default_stop_words() -> list[str]:
    """The default stop-word list (Spark ML's English list)."""
    return list(ENGLISH_STOP_WORDS)


def tokenize(text):
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def tfidf_weights(docs: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """(movieId, term, weight) for documents ``(movieId, text)``."""
    stops = sorted(set(default_stop_words() if stop_words is None else stop_words))
    n_docs = docs.agg(F.count(F.lit(1)).cast("double")).scalar()
    terms = docs.select("movieId", F.explode(tokenize(F.col("text"))).alias("term"))
    if stops:
        terms = terms.where(~F.col("term").isin(stops))
    tf = terms.groupBy("movieId", "term").agg(F.count(F.lit(1)).cast("double").alias("tf"))
    # Counted with a partial step and joined back: a template word's rows may then be split over
    # tasks, which a window over the term would not allow.
    spread = tf.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("df"))
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0
    raw = tf.join(spread, "term").withColumn("raw", F.col("tf") * idf)
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("movieId")))
    return raw.select("movieId", "term", (F.col("raw") / norm).alias("weight"))


def content_documents(features: DataFrame, eligible: DataFrame) -> DataFrame:
    """(movieId, text): the content text of every eligible movie."""
    return features.join(eligible.select("movieId"), "movieId", "left_semi").select(
        "movieId", F.col("contentText").alias("text")
    )


def content_neighbors(weights: DataFrame, seed_ids: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` content neighbours of each seed: (seedId, rank, movieId, score).

    ``seed_ids`` has one column ``seedId``; ``candidates`` one column ``movieId``
    (the eligible movies).  Zero-score candidates fill short lists.
    """
    unit = weights.select("movieId", "term", F.col("weight").alias("w"))
    seeds = unit.join(seed_ids.select(F.col("seedId").alias("movieId")), "movieId", "left_semi")
    return top_neighbors(block_neighbors(seeds, unit, "movieId", "term", k), seed_ids, candidates, k)
