"""DuckDB reference SQL for the recommendation, matching, fusion and evaluation jobs.

The similarity references are deliberately dense: every (seed, candidate)
pair of eligible movies is scored, zero included, which is what the sparse
Spark joins must reproduce.  They are meant for small test tables only.
"""

from __future__ import annotations

from reelrank.operators.content import ENGLISH_STOP_WORDS
from reelrank.operators.reports import PROMPT_GUIDANCE, PROMPT_HEADER
from reelrank.operators.vectors import GENRE_ALIASES
from reelrank.plans.batch_sql import FEATURE_PARTS, METRIC_CTES, MOVIE_COLS, blank, norm_title, strip_ws

_STOPS = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_ALIASES = ", ".join(
    f"CASE WHEN contains(lower(query), {_quote(a)}) THEN {_quote(g)} END" for a, g in GENRE_ALIASES
)
_STRIP_X = strip_ws("x")


BASE_CTES = f"""{METRIC_CTES},{FEATURE_PARTS},
q_titles AS (
  SELECT requestId, {norm_title('title')} AS q FROM rec_requests WHERE NOT {blank('title')}),
q_seeds AS (
  SELECT q.requestId, coalesce(ex.id, sub.id) AS seedId,
         CASE WHEN ex.id IS NOT NULL THEN 'exact' WHEN sub.id IS NOT NULL THEN 'substring' ELSE 'none' END AS matchKind
  FROM q_titles q
  LEFT JOIN (SELECT q.requestId, min(e.movieId) AS id FROM q_titles q
             JOIN g_eligible e ON e.normalizedTitle = q.q GROUP BY 1) ex USING (requestId)
  LEFT JOIN (SELECT q.requestId, min(e.movieId) AS id FROM q_titles q
             JOIN g_eligible e ON contains(e.normalizedTitle, q.q) GROUP BY 1) sub USING (requestId)),
pop AS (
  SELECT CAST(row_number() OVER (ORDER BY weightedRating DESC, popularityScore DESC, ratingCount DESC, movieId)
              AS INTEGER) AS rank, movieId, popularityScore AS score
  FROM g_eligible ORDER BY weightedRating DESC, popularityScore DESC, ratingCount DESC, movieId LIMIT 10),
w_docs AS (
  SELECT movieId, contentText AS text FROM f_features WHERE movieId IN (SELECT movieId FROM g_eligible)),
w_tf AS (
  SELECT movieId, term, CAST(count(*) AS DOUBLE) AS tf
  FROM (SELECT movieId, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM w_docs)
  WHERE term NOT IN ({_STOPS})
  GROUP BY 1, 2),
w_raw AS (
  SELECT tf.movieId, tf.term,
         tf.tf * (ln((1 + (SELECT CAST(count(*) AS DOUBLE) FROM w_docs)) / (1 + d.df)) + 1) AS raw
  FROM w_tf tf JOIN (SELECT term, CAST(count(*) AS DOUBLE) AS df FROM w_tf GROUP BY term) d USING (term)),
w_weights AS (
  SELECT movieId, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movieId)) AS weight FROM w_raw),
c_pairs AS (
  SELECT a.movieId AS seed, b.movieId AS mid, sum(a.weight * b.weight) AS s
  FROM w_weights a JOIN w_weights b ON a.term = b.term AND a.movieId <> b.movieId GROUP BY 1, 2),
c_top AS (
  SELECT * FROM (
    SELECT s.movieId AS seed, c.movieId AS mid, coalesce(p.s, 0.0) AS score,
           row_number() OVER (PARTITION BY s.movieId ORDER BY round(coalesce(p.s, 0.0), 9) DESC, c.movieId) AS rk
    FROM g_eligible s JOIN g_eligible c ON s.movieId <> c.movieId
    LEFT JOIN c_pairs p ON p.seed = s.movieId AND p.mid = c.movieId)
  WHERE rk <= 10),
i_matrix AS (
  SELECT movieId, userId, avg(rating) AS rating FROM s_ratings
  WHERE movieId IN (SELECT movieId FROM g_eligible) GROUP BY 1, 2),
i_unit AS (
  SELECT m.movieId, m.userId, m.rating / n.n AS w FROM i_matrix m
  JOIN (SELECT movieId, sqrt(sum(rating * rating)) AS n FROM i_matrix GROUP BY 1) n USING (movieId)),
i_pairs AS (
  SELECT a.movieId AS seed, b.movieId AS mid, sum(a.w * b.w) AS s
  FROM i_unit a JOIN i_unit b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY 1, 2),
i_top AS (
  SELECT * FROM (
    SELECT s.movieId AS seed, c.movieId AS mid, coalesce(p.s, 0.0) AS score,
           row_number() OVER (PARTITION BY s.movieId ORDER BY round(coalesce(p.s, 0.0), 9) DESC, c.movieId) AS rk
    FROM g_eligible s JOIN g_eligible c ON s.movieId <> c.movieId
    LEFT JOIN i_pairs p ON p.seed = s.movieId AND p.mid = c.movieId)
  WHERE rk <= 10),
v_best AS (SELECT movieId, max(embedding) AS emb FROM movie_vectors GROUP BY movieId),
v_el AS (SELECT movieId, unnest(emb) AS x, generate_subscripts(emb, 1) AS i FROM v_best),
v_unit AS (
  SELECT e.movieId, e.i, CASE WHEN n.n > 0 THEN CAST(CAST(e.x AS DOUBLE) / n.n AS FLOAT) ELSE e.x END AS u
  FROM v_el e JOIN (SELECT movieId, sqrt(sum(CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) AS n FROM v_el GROUP BY 1) n
  USING (movieId)
  WHERE e.movieId IN (SELECT movieId FROM g_metrics)),
q_el AS (
  SELECT requestId, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS i FROM query_vectors
  WHERE requestId IN (SELECT requestId FROM rec_requests WHERE NOT {blank('query')})),
q_unit AS (
  SELECT e.requestId, e.i, CASE WHEN n.n > 0 THEN CAST(e.x AS DOUBLE) / n.n ELSE CAST(e.x AS DOUBLE) END AS u
  FROM q_el e JOIN (SELECT requestId, sqrt(sum(CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) AS n FROM q_el GROUP BY 1) n
  USING (requestId)),
v_scores AS (
  SELECT q.requestId, v.movieId, sum(q.u * CAST(v.u AS DOUBLE)) AS score
  FROM q_unit q JOIN v_unit v ON q.i = v.i GROUP BY 1, 2),
v_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY requestId ORDER BY round(score, 9) DESC, movieId) AS rk FROM v_scores),
q_genres AS (
  SELECT requestId, list_sort(list_distinct([{_ALIASES}])) AS genres FROM rec_requests WHERE query IS NOT NULL),
s_sem AS (
  SELECT requestId, movieId, score, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY requestId ORDER BY round(score, 9) DESC, vrk) AS rank FROM (
      SELECT v.requestId, v.movieId, v.rk AS vrk,
             0.75 * v.score + 0.25 * (CASE WHEN len(g.genres) > 0
               THEN len(list_intersect(g.genres, coalesce(list_filter(
                      list_transform(string_split(m.genres, '|'), lambda x: {_STRIP_X}),
                      lambda x: length(x) > 0), []))) / len(g.genres)
               ELSE 0.0 END) AS score
      FROM v_ranked v JOIN g_metrics m USING (movieId) LEFT JOIN q_genres g USING (requestId)
      WHERE v.rk <= 90))
  WHERE rank <= 30)"""


def fusion_ctes(cands: str) -> str:
    """Merge, normalise, fuse and rank the candidate rows of CTE ``cands``."""
    return f"""
f_tagged AS (
  SELECT *, CASE source WHEN 'content' THEN 1 WHEN 'collaborative' THEN 2 WHEN 'popularity' THEN 3
                        WHEN 'semantic' THEN 4 ELSE 5 END AS so FROM {cands}),
f_seen AS (
  SELECT requestId, movieId, min(so * 1000000 + position) AS seen FROM f_tagged GROUP BY 1, 2),
f_merged AS (
  SELECT t.requestId, t.source, t.movieId, arg_max(t.score, t.position) AS score, any_value(t.so) AS so,
         any_value(s.seen) AS seen
  FROM f_tagged t JOIN f_seen s USING (requestId, movieId) GROUP BY 1, 2, 3),
f_norm AS (
  SELECT *, CASE WHEN round(max(score) OVER w, 9) = round(min(score) OVER w, 9) THEN 1.0
                 ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) END AS normalizedScore
  FROM f_merged WINDOW w AS (PARTITION BY requestId, source)),
f_fused AS (
  SELECT requestId, movieId,
         CAST(0.4 AS DOUBLE) * coalesce(max(CASE WHEN source = 'content' THEN normalizedScore END), 0.0)
       + CAST(0.4 AS DOUBLE) * coalesce(max(CASE WHEN source = 'collaborative' THEN normalizedScore END), 0.0)
       + CAST(0.2 AS DOUBLE) * coalesce(max(CASE WHEN source = 'popularity' THEN normalizedScore END), 0.0)
       + CAST(0.8 AS DOUBLE) * coalesce(max(CASE WHEN source = 'semantic' THEN normalizedScore END), 0.0) AS score,
         min(seen) AS seen
  FROM f_norm GROUP BY 1, 2),
f_ranked AS (
  SELECT requestId, CAST(row_number() OVER (PARTITION BY requestId ORDER BY round(score, 9) DESC, seen) AS INTEGER)
           AS rank, movieId, score, 'hybrid' AS source
  FROM f_fused)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


_RECS = f"""SELECT x.requestId, CAST(x.rank AS INTEGER) AS rank, {', '.join('m.' + c for c in MOVIE_COLS.split(', '))},
       x.score, {{source}} AS source
FROM {{table}} x JOIN g_metrics m ON m.movieId = x.{{mid}}"""

MATCH_EXACT_SQL = _with(
    BASE_CTES,
    """SELECT q.requestId, b.movieId, e.title FROM q_titles q
JOIN (SELECT normalizedTitle AS t, max(movieId) AS movieId FROM g_eligible GROUP BY 1) b ON q.q = b.t
JOIN g_eligible e ON e.movieId = b.movieId""",
)
MATCH_PARTIAL_SQL = _with(
    BASE_CTES,
    """SELECT requestId, CAST(rank AS INTEGER) AS rank, movieId, title, tier FROM (
  SELECT *, row_number() OVER (PARTITION BY requestId ORDER BY tier, length(title), movieId) AS rank FROM (
    SELECT q.requestId, e.movieId, e.title,
           CASE WHEN starts_with(e.normalizedTitle, q.q) THEN 1
                WHEN contains(e.normalizedTitle, ' ' || q.q) THEN 2 ELSE 3 END AS tier
    FROM q_titles q JOIN g_eligible e ON contains(e.normalizedTitle, q.q)))
WHERE rank <= 10""",
)
RESOLVE_SEED_SQL = _with(BASE_CTES, "SELECT * FROM q_seeds")
QUERY_GENRES_SQL = _with(BASE_CTES, "SELECT * FROM q_genres")
INTERACTION_MATRIX_SQL = _with(BASE_CTES, "SELECT * FROM i_matrix")
TFIDF_WEIGHTS_SQL = _with(BASE_CTES, "SELECT * FROM w_weights")
CONTENT_NEIGHBORS_ALL_SQL = _with(
    BASE_CTES, "SELECT seed AS movieId, CAST(rk AS INTEGER) AS rank, mid AS neighborId, score FROM c_top"
)
ITEM_NEIGHBORS_ALL_SQL = _with(
    BASE_CTES, "SELECT seed AS movieId, CAST(rk AS INTEGER) AS rank, mid AS neighborId, score FROM i_top"
)
CONTENT_RECOMMEND_SQL = _with(
    BASE_CTES + ",\nx_c AS (SELECT s.requestId, t.rk AS rank, t.mid, t.score FROM q_seeds s JOIN c_top t ON t.seed = s.seedId)",
    _RECS.format(source="'content'", table="x_c", mid="mid"),
)
COLLABORATIVE_RECOMMEND_SQL = _with(
    BASE_CTES + ",\nx_i AS (SELECT s.requestId, t.rk AS rank, t.mid, t.score FROM q_seeds s JOIN i_top t ON t.seed = s.seedId)",
    _RECS.format(source="'collaborative'", table="x_i", mid="mid"),
)
NORMALIZE_VECTORS_SQL = """WITH r AS (SELECT row_number() OVER () AS rid, movieId, embedding FROM movie_vectors),
e AS (SELECT rid, movieId, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS i FROM r),
n AS (SELECT rid, sqrt(sum(CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) AS n FROM e GROUP BY rid)
SELECT any_value(e.movieId) AS movieId, any_value(n.n) AS norm,
       list(CASE WHEN n.n > 0 THEN CAST(CAST(e.x AS DOUBLE) / n.n AS FLOAT) ELSE e.x END ORDER BY e.i) AS embedding
FROM e JOIN n USING (rid) GROUP BY rid"""
VECTOR_STORE_BUILD_SQL = _with(
    BASE_CTES,
    f"""SELECT {', '.join('m.' + c for c in MOVIE_COLS.split(', '))}, v.embedding
FROM g_metrics m JOIN (SELECT movieId, list(u ORDER BY i) AS embedding FROM v_unit GROUP BY movieId) v USING (movieId)""",
)
VECTOR_SEARCH_SQL = _with(
    BASE_CTES,
    """SELECT v.requestId, CAST(v.rk AS INTEGER) AS rank, v.movieId, m.title, v.score
FROM v_ranked v JOIN g_metrics m USING (movieId) WHERE v.rk <= 10""",
)
SEMANTIC_RECOMMEND_SQL = _with(BASE_CTES, _RECS.format(source="'semantic'", table="s_sem", mid="movieId"))

_SERVED = """x_cands AS (SELECT requestId, source, position, movieId, score FROM served_recs WHERE score IS NOT NULL)"""
MERGE_CANDIDATES_SQL = _with(
    _SERVED + "," + fusion_ctes("x_cands"),
    """SELECT requestId, source, movieId, score, CAST(seen // 1000000 AS INTEGER) AS firstSeenSource,
       CAST(seen % 1000000 AS INTEGER) AS firstSeenPosition FROM f_merged""",
)
NORMALIZE_SCORES_SQL = _with(
    _SERVED + "," + fusion_ctes("x_cands"), "SELECT requestId, source, movieId, normalizedScore FROM f_norm"
)
FUSE_SCORES_SQL = _with(_SERVED + "," + fusion_ctes("x_cands"), "SELECT requestId, movieId, score FROM f_fused")
RANK_CANDIDATES_SQL = _with(_SERVED + "," + fusion_ctes("x_cands"), "SELECT * FROM f_ranked")

_HYBRID_CANDS = """h_cands AS (
  SELECT s.requestId, 'content' AS source, t.rk AS position, t.mid AS movieId, t.score
  FROM q_seeds s JOIN c_top t ON t.seed = s.seedId
  UNION ALL
  SELECT s.requestId, 'collaborative', t.rk, t.mid, t.score FROM q_seeds s JOIN i_top t ON t.seed = s.seedId
  UNION ALL
  SELECT q.requestId, 'popularity', p.rank, p.movieId, p.score FROM q_titles q CROSS JOIN pop p
  UNION ALL
  SELECT r.requestId, 'popularity', p.rank, p.movieId, p.score FROM rec_requests r CROSS JOIN pop p
  WHERE {blank_title} AND (r.query IS NULL OR r.query = '')
  UNION ALL
  SELECT s.requestId, 'semantic', s.rank, s.movieId, s.score FROM s_sem s
  JOIN rec_requests r USING (requestId) WHERE {blank_title} AND r.query IS NOT NULL AND r.query <> '')""".format(
    blank_title=blank("r.title")
)
_QUERY_CANDS = """h_cands AS (
  SELECT s.requestId, 'semantic' AS source, s.rank AS position, s.movieId, s.score FROM s_sem s
  JOIN rec_requests r USING (requestId) WHERE NOT {blank_query})""".format(blank_query=blank("r.query"))

HYBRID_CTES = BASE_CTES + ",\n" + _HYBRID_CANDS + "," + fusion_ctes("h_cands") + """,
h_recs AS (SELECT * FROM f_ranked WHERE rank <= 10)"""
QUERY_CTES = BASE_CTES + ",\n" + _QUERY_CANDS + "," + fusion_ctes("h_cands") + """,
h_recs AS (SELECT * FROM f_ranked WHERE rank <= 10)"""

HYBRID_RECOMMEND_SQL = _with(HYBRID_CTES, _RECS.format(source="'hybrid'", table="h_recs", mid="movieId"))
QUERY_RECOMMEND_SQL = _with(QUERY_CTES, _RECS.format(source="'hybrid'", table="h_recs", mid="movieId"))

_DISPLAY = """CASE WHEN m.releaseYear IS NOT NULL AND NOT contains(m.title, '(' || CAST(m.releaseYear AS VARCHAR) || ')')
     THEN m.title || ' (' || CAST(m.releaseYear AS VARCHAR) || ')' ELSE m.title END"""
RECOMMENDATION_REPORT_SQL = _with(
    HYBRID_CTES,
    f"""SELECT x.requestId, x.rank, {_DISPLAY} AS displayTitle, m.releaseYear,
       replace(m.genres, '|', ', ') AS genresText,
       CAST(round(CAST(m.averageRating AS DECIMAL(18,9)), 2) AS DOUBLE) AS averageRating,
       m.ratingCount, x.source, CAST(round(CAST(x.score AS DECIMAL(18,9)), 3) AS DOUBLE) AS score
FROM h_recs x JOIN g_metrics m USING (movieId)""",
)
EXPLANATION_PROMPTS_SQL = _with(
    QUERY_CTES,
    f"""SELECT x.requestId,
  {_quote(PROMPT_HEADER)} || chr(10) || chr(10) || 'The user asked:' || chr(10) || chr(10) || '"' || any_value(r.query)
  || '"' || chr(10) || chr(10) || 'The recommendation engine returned these movies:' || chr(10) || chr(10)
  || string_agg(
       CAST(x.rank AS VARCHAR) || '. ' || {_DISPLAY} || chr(10)
       || 'Genres: ' || coalesce(replace(m.genres, '|', ', '), '') || chr(10)
       || 'Average Rating: ' || printf('%.2f', CAST(round(CAST(m.averageRating AS DECIMAL(18,9)), 2) AS DOUBLE)) || chr(10)
       || 'Hybrid Score: ' || printf('%.3f', CAST(round(CAST(x.score AS DECIMAL(18,9)), 3) AS DOUBLE)) || chr(10)
       || 'Recommendation Source: ' || x.source || chr(10),
       chr(10) ORDER BY x.rank)
  || chr(10) || chr(10) || {_quote(PROMPT_GUIDANCE)} AS prompt,
  CAST(count(*) AS INTEGER) AS movieCount
FROM h_recs x JOIN g_metrics m USING (movieId) JOIN rec_requests r USING (requestId)
GROUP BY x.requestId""",
)

_EVAL = """e_rel AS (SELECT DISTINCT requestId, movieId FROM relevant_items),
e_rc AS (SELECT requestId, count(*) AS relevantCount FROM e_rel GROUP BY 1),
e_lists AS (
  SELECT l.requestId, {keys_l} count(*) AS listSize, count(r.movieId) AS hits
  FROM {lists} l LEFT JOIN e_rel r ON r.requestId = l.requestId AND r.movieId = l.movieId
  GROUP BY l.requestId {group_l}),
e_all AS (
  SELECT l.requestId, {keys_l} l.listSize, coalesce(c.relevantCount, 0) AS relevantCount, l.hits
  FROM e_lists l LEFT JOIN e_rc c USING (requestId)
  UNION ALL
  SELECT c.requestId, {keys_null} 0, c.relevantCount, 0 FROM e_rc c
  WHERE c.requestId NOT IN (SELECT requestId FROM e_lists)),
e_scored AS (
  SELECT requestId, {keys} CAST(listSize AS BIGINT) AS listSize, CAST(relevantCount AS BIGINT) AS relevantCount,
         CAST(hits AS BIGINT) AS hits,
         CASE WHEN listSize > 0 THEN hits / listSize ELSE 0.0 END AS precision,
         CASE WHEN relevantCount > 0 THEN hits / relevantCount ELSE 0.0 END AS recall
  FROM e_all),
e_final AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
         CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END AS hitRate FROM e_scored)"""

_OFFLINE = _EVAL.format(
    keys_l="l.source,", group_l=", l.source", lists="served_recs", keys_null="CAST(NULL AS VARCHAR),", keys="source,"
)
OFFLINE_EVALUATION_SQL = _with(_OFFLINE, "SELECT * FROM e_final")
EVALUATION_SUMMARY_SQL = _with(
    _OFFLINE,
    """SELECT source, count(*) AS requests, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
       avg(hitRate) AS hitRate FROM e_final GROUP BY source""",
)
HYBRID_EVALUATION_SQL = _with(
    HYBRID_CTES + ",\n" + _EVAL.format(keys_l="", group_l="", lists="h_recs", keys_null="", keys=""),
    "SELECT * FROM e_final",
)
