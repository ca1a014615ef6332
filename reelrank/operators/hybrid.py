"""Hybrid recommendation over a whole table of requests.

Each request takes exactly one mode:

* title mode (title not blank): content and collaborative neighbours of
  the resolved seed, plus the popularity list;
* query mode (else, query non-null and non-empty): semantic candidates;
* fallback (otherwise): the popularity list.

Candidates of all modes are unioned into one long table and go through a
single merge -> normalise -> fuse -> rank plan partitioned by request, so
a batch of requests costs one job instead of one job per request.  A
request that resolves to nothing simply contributes no candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.context import shared_dir
from reelrank.functions.text import is_blank
from reelrank.operators import collaborative, content, fusion, matching, popularity, vectors
from reelrank.operators.metrics import MOVIE_COLUMNS
from reelrank.sources.layers import materialize

TOP_N = 10
CANDIDATE_COLUMNS = ["requestId", "source", "position", "movieId", "score"]
RECS_COLUMNS = ["requestId", "rank", *MOVIE_COLUMNS, "score", "source"]


class RecommenderInputs:
    """The model tables a recommender run needs, each built on first use.

    ``metrics``: movie metrics; ``eligible``: eligible movies; ``weights``:
    TF-IDF weights of eligible movies; ``item_vectors``: unit co-rating
    vectors; ``store``: the vector table; ``query_vectors``: encoded queries.
    Each is given either as a DataFrame or as a zero-argument function that
    builds it; a builder runs once, when a plan first asks for the table, so
    a job that needs only co-rating vectors never builds the TF-IDF table.
    """

    _NAMES = ("metrics", "eligible", "weights", "item_vectors", "store", "query_vectors")

    def __init__(self, **tables):
        unknown = set(tables) - set(self._NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._sources = {name: tables.get(name) for name in self._NAMES}
        self._built: dict[str, DataFrame | None] = {}

    def __getattr__(self, name: str):
        if name.startswith("_") or name not in self._NAMES:
            raise AttributeError(name)
        if name not in self._built:
            source = self._sources[name]
            self._built[name] = source() if callable(source) else source
        return self._built[name]


def _candidates(ids: DataFrame) -> DataFrame:
    return ids.select("movieId")


def attach_movies(ranked: DataFrame, metrics: DataFrame, source: str | None = None) -> DataFrame:
    """Join movie columns to (requestId, rank, movieId, score[, source]) rows."""
    out = ranked.join(metrics.select(*MOVIE_COLUMNS), "movieId")
    src = F.lit(source) if source is not None else F.col("source")
    return out.select("requestId", "rank", *MOVIE_COLUMNS, "score", src.alias("source"))


def seed_neighbors(inputs: RecommenderInputs, seeds: DataFrame, source: str, k: int) -> DataFrame:
    """(requestId, rank, movieId, score) neighbours of each request's seed."""
    seed_ids = seeds.where(F.col("seedId").isNotNull()).select("seedId").distinct()
    cands = _candidates(inputs.eligible)
    if source == "content":
        nb = content.content_neighbors(inputs.weights, seed_ids, cands, k)
    else:
        nb = collaborative.item_neighbors(inputs.item_vectors, seed_ids, cands, k)
    return seeds.join(nb, "seedId").select("requestId", "rank", "movieId", "score")


def popular_for(requests: DataFrame, popular: DataFrame) -> DataFrame:
    """The popularity list attached to every given request.

    The list holds at most ``top_n`` rows, so it is inlined as a one-row
    scalar subquery and exploded per request instead of joined.
    """
    items = popular.agg(F.collect_list(F.struct("rank", "movieId", "score")).alias("l")).scalar()
    return requests.select("requestId", F.explode(items).alias("p")).select(
        "requestId", F.col("p.rank").alias("rank"), F.col("p.movieId").alias("movieId"), F.col("p.score").alias("score")
    )


def semantic_for(inputs: RecommenderInputs, requests: DataFrame, top_k: int) -> DataFrame:
    """Semantic recommendations (RECS rows, source 'semantic') for query requests."""
    queries = vectors.unit_queries(requests, inputs.query_vectors)
    corpus = inputs.store.select("movieId", "title", "embedding")
    cands = vectors.vector_search(queries, corpus, vectors.semantic_candidates_k(top_k))
    wanted = vectors.query_genres(requests)
    return vectors.semantic_rerank(cands, wanted, inputs.metrics, top_k)


def _as_candidates(rows: DataFrame, source: str) -> DataFrame:
    return rows.select("requestId", F.lit(source).alias("source"), F.col("rank").alias("position"), "movieId", "score")


def seeded_candidates(inputs: RecommenderInputs, seeds: DataFrame, top_n: int) -> DataFrame:
    """Neighbours of each request's seed, and the popularity list: candidates of requests (requestId, seedId; null without a seed)."""
    popular = popularity.popular_movies(inputs.eligible, top_n)
    return (
        _as_candidates(seed_neighbors(inputs, seeds, "content", top_n), "content")
        .unionByName(_as_candidates(seed_neighbors(inputs, seeds, "collaborative", top_n), "collaborative"))
        .unionByName(_as_candidates(popular_for(seeds, popular), "popularity"))
    )


def title_seeds(inputs: RecommenderInputs, requests: DataFrame) -> DataFrame:
    """(requestId, seedId) of every request whose title is not blank; null where it resolves to nothing."""
    shared_dir(requests.sparkSession)
    # Both neighbour branches read the seeds; a reliable checkpoint resolves them once.
    return matching.resolve_seed(matching.typed_titles(requests), inputs.eligible).select("requestId", "seedId").checkpoint()


def title_candidates(inputs: RecommenderInputs, requests: DataFrame, top_n: int) -> DataFrame:
    return seeded_candidates(inputs, title_seeds(inputs, requests), top_n)


def _modes():
    """Whether a request has a title, and whether it has a query."""
    return ~is_blank(F.col("title")), F.col("query").isNotNull() & (F.length("query") > 0)


def untitled_candidates(inputs: RecommenderInputs, requests: DataFrame, top_n: int) -> DataFrame:
    """Candidates of requests without a title: semantic ones for a query, else the popularity list."""
    _, has_query = _modes()
    popular = popularity.popular_movies(inputs.eligible, top_n)
    found = _as_candidates(popular_for(requests.where(~has_query), popular), "popularity")
    if inputs.store is not None and inputs.query_vectors is not None:
        semantic = semantic_for(inputs, requests.where(has_query), max(3 * top_n, 20))
        found = found.unionByName(_as_candidates(semantic, "semantic"))
    return found


def hybrid_candidates(inputs: RecommenderInputs, requests: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Candidate rows of every request according to its mode."""
    has_title, _ = _modes()
    return title_candidates(inputs, requests.where(has_title), top_n).unionByName(untitled_candidates(inputs, requests.where(~has_title), top_n))


def answer_requests(inputs: RecommenderInputs, requests: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Lists for requests that may name their seed by id: requestId, rank, mode, movieId, title, score.

    ``requests`` has requestId, seedId, title and query.  The first that is given decides the mode: seed, title, query or popular.  A
    request's seed never appears in its own list.
    """
    has_title, has_query = _modes()
    mode = F.when(F.col("seedId").isNotNull(), "seed").when(has_title, "title").when(has_query, "query").otherwise("popular")
    moded = requests.select("requestId", "seedId", "title", "query", mode.alias("mode"))
    given = moded.where("mode = 'seed'").select("requestId", "seedId")
    typed = title_seeds(inputs, moded.where("mode = 'title'").select("requestId", "title"))
    seeds = given.unionByName(typed).checkpoint()
    # Only eligible movies have neighbours; the popularity list of other seeds still leaves them out.
    known = seeds.join(inputs.eligible.select(F.col("movieId").alias("seedId")), "seedId", "left_semi").select("requestId", F.col("seedId").alias("known"))
    near = seeded_candidates(inputs, seeds.join(known, "requestId", "left").select("requestId", F.col("known").alias("seedId")), top_n)
    near = near.join(seeds, "requestId").where(F.col("seedId").isNull() | (F.col("movieId") != F.col("seedId"))).select(*near.columns)
    found = near.unionByName(untitled_candidates(inputs, moded.where("mode in ('query', 'popular')"), top_n))
    ranked = fusion.rank_candidates(found).where(F.col("rank") <= top_n)
    return attach_movies(ranked, inputs.metrics).join(moded.select("requestId", "mode"), "requestId").select(
        "requestId", "rank", "mode", "movieId", "title", "score")


def hybrid_recommend(inputs: RecommenderInputs, requests: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Fused top ``top_n`` recommendations per request (RECS rows, source 'hybrid')."""
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    ranked = fusion.rank_candidates(hybrid_candidates(inputs, requests, top_n)).where(F.col("rank") <= top_n)
    return attach_movies(ranked, inputs.metrics)


def related_movies(inputs: RecommenderInputs, top_n: int = TOP_N) -> DataFrame:
    """A fused list for every eligible movie, itself left out: (movieId, rank, relatedId, score)."""
    ids, cands = inputs.eligible.select(F.col("movieId").alias("seedId")), _candidates(inputs.eligible)
    near = {
        "content": content.content_neighbors(inputs.weights, ids, cands, top_n),
        "collaborative": collaborative.item_neighbors(inputs.item_vectors, ids, cands, top_n),
    }
    seeds = ids.select(F.col("seedId").alias("requestId"))
    found = _as_candidates(popular_for(seeds, popularity.popular_movies(inputs.eligible, top_n)), "popularity")
    for source, rows in near.items():
        found = found.unionByName(_as_candidates(rows.withColumnRenamed("seedId", "requestId"), source))
    ranked = fusion.rank_candidates(found.where(F.col("movieId") != F.col("requestId"))).where(F.col("rank") <= top_n)
    return ranked.select(F.col("requestId").alias("movieId"), "rank", F.col("movieId").alias("relatedId"), "score")


def query_recommend(inputs: RecommenderInputs, requests: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Query mode only, ignoring any title: requests with a non-blank query."""
    queries = requests.where(~is_blank(F.col("query")))
    semantic = semantic_for(inputs, queries, max(3 * top_n, 20))
    ranked = fusion.rank_candidates(_as_candidates(semantic, "semantic")).where(F.col("rank") <= top_n)
    return attach_movies(ranked, inputs.metrics)


def recommend_by_title(
    inputs: RecommenderInputs, requests: DataFrame, top_n: int = TOP_N, work_dir: str | None = None
) -> DataFrame:
    """Route title requests: exact matches get title-mode recommendations, others suggestions.

    The resolution feeds both branches; with ``work_dir`` it is written once
    there and read back, so the matching cascade runs once rather than once
    per branch.  Columns: requestId, status, rank, movieId, title, score, source.
    """
    queries = matching.typed_titles(requests)
    resolved = matching.resolve_titles(queries, inputs.eligible)
    if work_dir is not None:
        resolved = materialize(resolved, work_dir, "resolved_titles")
    exact_ids = resolved.where(F.col("matchType") == "exact").select("requestId")
    exact_requests = requests.join(exact_ids, "requestId", "left_semi")
    ranked = fusion.rank_candidates(title_candidates(inputs, exact_requests, top_n)).where(F.col("rank") <= top_n)
    recommended = attach_movies(ranked, inputs.metrics).select(
        "requestId", F.lit("recommended").alias("status"), "rank", "movieId", "title", "score", "source"
    )
    others = resolved.where(F.col("matchType") != "exact").select(
        "requestId",
        F.when(F.col("matchType") == "none", "not_found").otherwise("suggestions").alias("status"),
        "rank",
        "movieId",
        "title",
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("string").alias("source"),
    )
    return recommended.unionByName(others)
