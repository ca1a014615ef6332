"""DuckDB reference SQL for the cleaning, quality, gold and report jobs.

Each constant is one query over the raw tables registered as views under
their own names; it returns the rows and columns of the Spark job of the
same name.  Shared steps (the silver cleaning and the movie metrics) are
common table expressions composed from the fragments below.
"""

from __future__ import annotations

# Characters stripped as surrounding whitespace (Python's str.strip set), RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def norm_title(expr: str) -> str:
    return f"lower({strip_ws(expr)})"


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR length({strip_ws(expr)}) = 0)"


def rnd(expr: str, digits: int) -> str:
    """Round half away from zero on the decimal value, as a double."""
    return f"CAST(round(CAST({expr} AS DECIMAL(18,9)), {digits}) AS DOUBLE)"


def num_text(expr: str) -> str:
    """A rounded double as text: '4.0', '3.92', and 'd.0E-4' style below 0.001."""
    return (
        f"(CASE WHEN {expr} > 0 AND {expr} < 0.001 THEN "
        f"CAST(CAST(round({expr} * 10000) AS INTEGER) AS VARCHAR) || '.0E-4' "
        f"ELSE CAST({expr} AS VARCHAR) END)"
    )


SILVER_CTES = f"""
s_movies AS (
  SELECT movieId, title, genres, releaseYear FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId
      ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST, releaseYear DESC NULLS LAST) AS rn
    FROM (
      SELECT CAST(movieId AS BIGINT) AS movieId,
             trim(title, ' ') AS title,
             CASE WHEN trim(genres, ' ') = '(no genres listed)' THEN NULL ELSE trim(genres, ' ') END AS genres,
             TRY_CAST(NULLIF(regexp_extract(trim(title, ' '), '\\((\\d{{4}})\\)$', 1), '') AS INTEGER) AS releaseYear
      FROM movie_catalog))
  WHERE rn = 1),
s_ratings AS (
  SELECT CAST(userId AS BIGINT) AS userId, CAST(movieId AS BIGINT) AS movieId,
         max(CAST(rating AS DOUBLE)) AS rating, CAST("timestamp" AS BIGINT) AS sourceTimestamp,
         make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS ratingTimestamp
  FROM movie_ratings
  WHERE rating >= 0.5 AND rating <= 5.0 AND NOT isnan(rating)
  GROUP BY 1, 2, 4, 5),
s_tags AS (
  SELECT DISTINCT CAST(userId AS BIGINT) AS userId, CAST(movieId AS BIGINT) AS movieId,
         lower(trim(tag, ' ')) AS tag, CAST("timestamp" AS BIGINT) AS sourceTimestamp,
         make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS tagTimestamp
  FROM movie_tags
  WHERE tag IS NOT NULL AND length(trim(tag, ' ')) > 0),
s_links AS (
  SELECT movieId, imdbId, tmdbId FROM (
    SELECT CAST(movieId AS BIGINT) AS movieId, CAST(imdbId AS BIGINT) AS imdbId,
           TRY_CAST(tmdbId AS BIGINT) AS tmdbId,
           row_number() OVER (PARTITION BY movieId
             ORDER BY imdbId DESC NULLS LAST, TRY_CAST(tmdbId AS BIGINT) DESC NULLS LAST) AS rn
    FROM movie_links)
  WHERE rn = 1)"""

METRIC_CTES = f"""{SILVER_CTES},
g_c AS (SELECT avg(rating) AS c FROM s_ratings),
g_per AS (SELECT movieId, count(*) AS v, avg(rating) AS r FROM s_ratings GROUP BY movieId),
g_stats AS (
  SELECT m.movieId, CAST(coalesce(p.v, 0) AS BIGINT) AS ratingCount,
         coalesce(p.r, g_c.c) AS averageRating, g_c.c AS globalAverage
  FROM s_movies m LEFT JOIN g_per p USING (movieId) CROSS JOIN g_c),
g_metrics AS (
  SELECT m.movieId, m.title, m.releaseYear, m.genres, s.ratingCount,
         {rnd('s.averageRating', 3)} AS averageRating,
         {rnd('''CASE WHEN s.ratingCount = 0 THEN s.globalAverage
               ELSE (CAST(s.ratingCount AS DOUBLE) / (s.ratingCount + 50)) * s.averageRating
                    + (CAST(50.0 AS DOUBLE) / (s.ratingCount + 50)) * s.globalAverage END''', 3)} AS weightedRating,
         {rnd('CAST(s.ratingCount AS DOUBLE) / NULLIF((SELECT max(ratingCount) FROM g_stats), 0)', 4)} AS popularityScore
  FROM s_movies m JOIN g_stats s USING (movieId)),
g_eligible AS (
  SELECT *, {norm_title('title')} AS normalizedTitle FROM g_metrics WHERE ratingCount >= 10)"""

GENRE_CTES = f"""{METRIC_CTES},
g_genres AS (
  SELECT genreName, count(DISTINCT movieId) AS movieCount,
         {rnd('avg(averageRating)', 3)} AS averageRating,
         {rnd('avg(weightedRating)', 3)} AS averageWeightedRating,
         {rnd('avg(popularityScore)', 4)} AS averagePopularity
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genreName, averageRating, weightedRating, popularityScore
        FROM g_metrics WHERE genres IS NOT NULL)
  GROUP BY genreName)"""

USER_PARTS = f"""
u_stats AS (
  SELECT userId, count(*) AS moviesRated, {rnd('avg(rating)', 3)} AS averageRatingGiven,
         min(rating) AS minimumRating, max(rating) AS maximumRating,
         {rnd('var_samp(rating)', 3)} AS ratingVariance
  FROM s_ratings GROUP BY userId),
u_genre_counts AS (
  SELECT r.userId, g.genreName, count(*) AS genreCount
  FROM s_ratings r
  JOIN (SELECT movieId, unnest(string_split(genres, '|')) AS genreName FROM s_movies WHERE genres IS NOT NULL) g
    USING (movieId)
  GROUP BY 1, 2),
u_fav AS (
  SELECT userId, genreName AS favoriteGenre, genreCount FROM (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY genreCount DESC, genreName) AS rn FROM u_genre_counts)
  WHERE rn = 1),
u_prefs AS (
  SELECT s.*, f.favoriteGenre FROM u_stats s LEFT JOIN u_fav f USING (userId))"""
USER_CTES = f"{SILVER_CTES},{USER_PARTS}"

TAG_CTES = f"""{SILVER_CTES},
t_rollup AS (
  SELECT movieId, array_to_string(list_sort(list(tag)), ', ') AS tags, count(*) AS tagCount
  FROM (SELECT DISTINCT movieId, tag FROM s_tags) GROUP BY movieId)"""

FEATURE_PARTS = f"""
t_rollup AS (
  SELECT movieId, array_to_string(list_sort(list(tag)), ', ') AS tags
  FROM (SELECT DISTINCT movieId, tag FROM s_tags) GROUP BY movieId),
f_features AS (
  SELECT m.*, coalesce(t.tags, 'No tags available') AS tags,
    concat_ws('. ',
      'Title: ' || m.title,
      'Genres: ' || replace(m.genres, '|', ', '),
      'Tags: ' || coalesce(t.tags, 'No tags available'),
      'Average Rating: ' || {num_text(rnd('m.averageRating', 2))},
      'Weighted Rating: ' || {num_text(rnd('m.weightedRating', 2))},
      'Popularity Score: ' || {num_text(rnd('m.popularityScore', 4))}) AS contentText
  FROM g_metrics m LEFT JOIN t_rollup t USING (movieId))"""
FEATURE_CTES = f"{METRIC_CTES},{FEATURE_PARTS}"

MOVIE_COLS = "movieId, title, releaseYear, genres, ratingCount, averageRating, weightedRating, popularityScore"


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


CLEAN_MOVIES_SQL = _with(SILVER_CTES, "SELECT * FROM s_movies")
CLEAN_RATINGS_SQL = _with(SILVER_CTES, "SELECT userId, movieId, rating, sourceTimestamp, ratingTimestamp FROM s_ratings")
CLEAN_TAGS_SQL = _with(SILVER_CTES, "SELECT * FROM s_tags")
CLEAN_LINKS_SQL = _with(SILVER_CTES, "SELECT * FROM s_links")
ITEM_RATING_STATS_SQL = _with(METRIC_CTES, "SELECT * FROM g_stats")
MOVIE_METRICS_SQL = _with(METRIC_CTES, "SELECT * FROM g_metrics")
ELIGIBLE_MOVIES_SQL = _with(METRIC_CTES, "SELECT * FROM g_eligible")
GENRE_METRICS_SQL = _with(GENRE_CTES, "SELECT * FROM g_genres")
USER_RATING_STATS_SQL = _with(USER_CTES, "SELECT * FROM u_stats")
FAVORITE_GENRE_SQL = _with(USER_CTES, "SELECT * FROM u_fav")
USER_PREFERENCES_SQL = _with(USER_CTES, "SELECT * FROM u_prefs")
TAG_ROLLUP_SQL = _with(TAG_CTES, "SELECT * FROM t_rollup")
RECOMMENDATION_FEATURES_SQL = _with(FEATURE_CTES, "SELECT * FROM f_features")
EMBEDDING_TEXT_SQL = _with(
    METRIC_CTES,
    f"""SELECT {MOVIE_COLS},
  concat_ws('. ', title, 'Genres: ' || replace(genres, '|', ', '),
            'Average rating: ' || {num_text(rnd('averageRating', 1))}) AS combinedText
FROM g_metrics""",
)
POPULAR_MOVIES_SQL = _with(
    METRIC_CTES,
    f"""SELECT CAST(row_number() OVER (ORDER BY weightedRating DESC, popularityScore DESC, ratingCount DESC, movieId)
              AS INTEGER) AS rank,
       {MOVIE_COLS}, popularityScore AS score, 'popularity' AS source
FROM g_eligible
ORDER BY weightedRating DESC, popularityScore DESC, ratingCount DESC, movieId
LIMIT 10""",
)
TOP_RATED_REPORT_SQL = _with(
    METRIC_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY weightedRating DESC, movieId) AS INTEGER) AS rank,
       movieId, title, weightedRating, averageRating, ratingCount
FROM g_metrics ORDER BY weightedRating DESC, movieId LIMIT 10""",
)
MOST_RATED_REPORT_SQL = _with(
    METRIC_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY ratingCount DESC, movieId) AS INTEGER) AS rank,
       movieId, title, ratingCount, averageRating
FROM g_metrics ORDER BY ratingCount DESC, movieId LIMIT 10""",
)
GENRE_RATING_REPORT_SQL = _with(
    GENRE_CTES,
    """SELECT genreName, averageRating,
       CAST(row_number() OVER (ORDER BY averageRating, genreName) AS INTEGER) AS rank
FROM g_genres""",
)
USER_SUMMARY_SQL = _with(
    USER_CTES,
    """SELECT count(*) AS userCount, avg(moviesRated) AS averageMoviesRated,
       avg(averageRatingGiven) AS averageRatingGiven,
       arg_min(userId, [-moviesRated, userId]) AS mostActiveUser,
       max(moviesRated) AS mostActiveCount,
       (SELECT favoriteGenre FROM u_prefs WHERE favoriteGenre IS NOT NULL
        GROUP BY favoriteGenre ORDER BY count(*) DESC, favoriteGenre LIMIT 1) AS topFavoriteGenre
FROM u_prefs HAVING count(*) > 0""",
)

_RAW = [
    ("movies", "movie_catalog", [("movieId", "bigint", False), ("title", "string", False), ("genres", "string", False)]),
    (
        "ratings",
        "movie_ratings",
        [("userId", "bigint", False), ("movieId", "bigint", False), ("rating", "double", True), ("timestamp", "bigint", False)],
    ),
    (
        "tags",
        "movie_tags",
        [("userId", "bigint", False), ("movieId", "bigint", False), ("tag", "string", False), ("timestamp", "bigint", False)],
    ),
    ("links", "movie_links", [("movieId", "bigint", False), ("imdbId", "bigint", False), ("tmdbId", "double", True)]),
]


def _null_expr(col: str, floating: bool) -> str:
    c = f'"{col}"'
    return f"({c} IS NULL OR isnan({c}))" if floating else f"{c} IS NULL"


def _profile_parts() -> list[str]:
    parts = []
    for dataset, table, cols in _RAW:
        names = ", ".join(f'"{c}"' for c, _, _ in cols)
        total = " + ".join(f"count_if({_null_expr(c, f)})" for c, _, f in cols)
        for c, typ, floating in cols:
            parts.append(
                f"""SELECT '{dataset}' AS dataset, '{c}' AS columnName, '{typ}' AS columnType,
       (SELECT count_if({_null_expr(c, floating)}) FROM {table}) AS nullCount,
       (SELECT count(*) FROM {table}) AS rowCount, CAST({len(cols)} AS BIGINT) AS columnCount,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {names} FROM {table})) AS duplicateRows,
       (SELECT {total} FROM {table}) AS totalNulls"""
            )
    return parts


RAW_PROFILE_SQL = "\nUNION ALL\n".join(_profile_parts())

_REQUIRED = {
    "movies": ("movie_catalog", ["movieId", "title"]),
    "ratings": ("movie_ratings", ["userId", "movieId", "rating", "timestamp"]),
    "tags": ("movie_tags", ["userId", "movieId", "tag", "timestamp"]),
    "links": ("movie_links", ["movieId", "imdbId"]),
}
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dataset, '{c}' AS columnName, count_if("{c}" IS NULL) AS nullCount,
       count_if("{c}" IS NULL) = 0 AS passed FROM {t}"""
    for d, (t, cols) in _REQUIRED.items()
    for c in cols
)

_KEYS = {
    "movies": ("movie_catalog", ["movieId"]),
    "ratings": ("movie_ratings", ["userId", "movieId", "timestamp"]),
    "tags": ("movie_tags", ["userId", "movieId", "tag", "timestamp"]),
    "links": ("movie_links", ["movieId"]),
}
CHECK_UNIQUE_KEY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dataset, '{', '.join(k)}' AS keyColumns, count(*) AS duplicateGroups,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicateRows, count(*) = 0 AS passed
FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(f'"{c}"' for c in k)} HAVING count(*) > 1)"""
    for d, (t, k) in _KEYS.items()
)

CHECK_RATING_RANGE_SQL = """SELECT 'rating' AS columnName, 0.5::DOUBLE AS minimum, 5.0::DOUBLE AS maximum,
       count_if(rating IS NOT NULL AND (isnan(rating) OR rating < 0.5 OR rating > 5.0)) AS violations,
       count_if(rating IS NULL) AS nullCount,
       count_if(rating IS NOT NULL AND (isnan(rating) OR rating < 0.5 OR rating > 5.0)) = 0 AS passed
FROM movie_ratings"""

CHECK_NON_BLANK_SQL = """SELECT 'movies' AS dataset, 'title' AS columnName,
       count_if(title IS NOT NULL AND length(trim(title, ' ')) = 0) AS violations,
       count_if(title IS NOT NULL AND length(trim(title, ' ')) = 0) = 0 AS passed FROM movie_catalog
UNION ALL
SELECT 'tags', 'tag', count_if(tag IS NOT NULL AND length(trim(tag, ' ')) = 0),
       count_if(tag IS NOT NULL AND length(trim(tag, ' ')) = 0) = 0 FROM movie_tags"""

_SILVER_RULES = [
    ("movies", "s_movies", "not_null", "movieId"),
    ("movies", "s_movies", "not_null", "title"),
    ("movies", "s_movies", "non_blank", "title"),
    ("ratings", "s_ratings", "not_null", "userId"),
    ("ratings", "s_ratings", "not_null", "movieId"),
    ("ratings", "s_ratings", "not_null", "rating"),
    ("ratings", "s_ratings", "not_null", "sourceTimestamp"),
    ("ratings", "s_ratings", "not_null", "ratingTimestamp"),
    ("ratings", "s_ratings", "range", "rating"),
    ("tags", "s_tags", "not_null", "userId"),
    ("tags", "s_tags", "not_null", "movieId"),
    ("tags", "s_tags", "not_null", "tag"),
    ("tags", "s_tags", "not_null", "sourceTimestamp"),
    ("tags", "s_tags", "not_null", "tagTimestamp"),
    ("tags", "s_tags", "non_blank", "tag"),
    ("links", "s_links", "not_null", "movieId"),
    ("links", "s_links", "not_null", "imdbId"),
]
_SILVER_KEYS = [
    ("movies", "s_movies", ["movieId"]),
    ("ratings", "s_ratings", ["userId", "movieId", "sourceTimestamp"]),
    ("tags", "s_tags", ["userId", "movieId", "tag", "sourceTimestamp"]),
    ("links", "s_links", ["movieId"]),
]


def _rule_expr(rule: str, col: str) -> str:
    if rule == "not_null":
        return f"count_if({col} IS NULL)"
    if rule == "non_blank":
        return f"count_if({col} IS NOT NULL AND length(trim({col}, ' ')) = 0)"
    return f"count_if({col} IS NOT NULL AND (isnan({col}) OR {col} < 0.5 OR {col} > 5.0))"


_silver_parts = [
    f"SELECT '{d}' AS dataset, '{rule}' AS rule, '{c}' AS columns, {_rule_expr(rule, c)} AS violations FROM {t}"
    for d, t, rule, c in _SILVER_RULES
] + [
    f"""SELECT '{d}', 'unique_key', '{', '.join(k)}',
       (SELECT count(*) FROM (SELECT 1 FROM {t} GROUP BY {', '.join(k)} HAVING count(*) > 1))"""
    for d, t, k in _SILVER_KEYS
]
SILVER_QUALITY_REPORT_SQL = _with(
    SILVER_CTES,
    "SELECT dataset, rule, columns, violations, violations = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_silver_parts)
    + ")",
)

CHECK_SCHEMA_SQL = """SELECT * FROM (VALUES
  ('movies', true, true, NULL::VARCHAR), ('ratings', true, true, NULL::VARCHAR),
  ('tags', true, true, NULL::VARCHAR), ('links', true, true, NULL::VARCHAR))
  AS t(dataset, namesMatch, typesMatch, problem)"""

BRONZE_INGEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dataset, count(*) AS rowCount, CAST({len(cols)} AS BIGINT) AS columnCount,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(f'"{c}"' for c, _, _ in cols)} FROM {t}))
         AS duplicateRows,
       {' + '.join(f"count_if({_null_expr(c, f)})" for c, _, f in cols)} AS nullCount
FROM {t}"""
    for d, t, cols in _RAW
)

SILVER_ETL_SQL = _with(
    SILVER_CTES,
    """SELECT 'movies' AS dataset, (SELECT count(*) FROM movie_catalog) AS bronzeRows,
       (SELECT count(*) FROM s_movies) AS silverRows, true AS passed
UNION ALL SELECT 'ratings', (SELECT count(*) FROM movie_ratings), (SELECT count(*) FROM s_ratings), true
UNION ALL SELECT 'tags', (SELECT count(*) FROM movie_tags), (SELECT count(*) FROM s_tags), true
UNION ALL SELECT 'links', (SELECT count(*) FROM movie_links), (SELECT count(*) FROM s_links), true""",
)

GOLD_BUILD_SQL = _with(
    f"{GENRE_CTES},{USER_PARTS},{FEATURE_PARTS}",
    """SELECT 'movie_metrics' AS tableName, (SELECT count(*) FROM g_metrics) AS rowCount
UNION ALL SELECT 'genre_metrics', (SELECT count(*) FROM g_genres)
UNION ALL SELECT 'user_preferences', (SELECT count(*) FROM u_prefs)
UNION ALL SELECT 'recommendation_features', (SELECT count(*) FROM f_features)""",
)
