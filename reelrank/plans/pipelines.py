"""Layered batch pipelines: raw -> bronze -> silver -> gold, and the vector table.

Each pipeline writes Parquet layers under a root folder, overwriting any
earlier copy of a table, and returns a small report DataFrame.  A failure
stops the run; tables written before it stay.  The jobs over a data folder keep
one root per folder, so that a second run replaces the tables of the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelrank.context import job_dir, stable_key
from reelrank.operators import cleaning, codes, hybrid, metrics, quality, vectors
from reelrank.plans.serving import stored_inputs
from reelrank.sources.layers import layer_path, materialize, read_layer, write_layer
from reelrank.sources.raw_scan import path_exists, scan_csv_export, scan_source
from reelrank.sources.tables import DATASET_ORDER, RAW_TABLES, RAW_TYPES, REQUIRED_COLUMNS, read_raw, read_table, table_path


GOLD_TABLES = ["movie_metrics", "genre_metrics", "user_preferences", "recommendation_features"]


def run_bronze(spark: SparkSession, sources: dict[str, str], bronze_root: str, fmt: str = "parquet") -> DataFrame:
    """Land each dataset unchanged after the existence, row and column checks.

    ``sources`` maps dataset names to paths, processed in the standard order.
    Returns one profile row per landed dataset.
    """
    profiles = []
    for dataset in DATASET_ORDER:
        df = scan_source(spark, sources[dataset], REQUIRED_COLUMNS[dataset], fmt)
        landed = materialize(df, bronze_root, dataset)
        profiles.append(quality.dataset_profile(landed, dataset))
    return reduce(DataFrame.unionByName, profiles)


def run_csv_ingest(spark: SparkSession, sources: dict[str, str], bronze_root: str) -> DataFrame:
    """Land CSV exports of the four datasets as typed bronze tables and profile every column.

    ``sources`` maps dataset names to a CSV file or a folder of them.  The first dataset without
    files, rows or one of its columns stops the run.
    """
    profiles = [
        quality.column_profile(materialize(scan_csv_export(spark, sources[d], RAW_TYPES[d]), bronze_root, d), d)
        for d in DATASET_ORDER
    ]
    return reduce(DataFrame.unionByName, profiles)


def run_silver(spark: SparkSession, bronze: dict[str, DataFrame], silver_root: str) -> DataFrame:
    """Clean, schema-check and quality-gate each dataset; write only those that pass.

    The cleaned rows are checkpointed once, so the rule aggregation and the
    write read the same materialised rows.  A failing dataset raises a
    ``QualityError`` naming every failed rule and stops the run.
    """
    rows = []
    for dataset in DATASET_ORDER:
        raw = bronze[dataset]
        cleaned = cleaning.CLEANERS[dataset](raw)
        schema_row = quality.check_schema(spark, cleaned, dataset).first()
        if not schema_row["typesMatch"]:
            raise quality.QualityError(f"{schema_row['problem']} for {dataset}")
        cleaned = cleaned.checkpoint(eager=True)
        report = quality.quality_suite(cleaned, dataset).collect()
        quality.raise_on_failures(report, dataset)
        write_layer(cleaned, silver_root, dataset)
        rows.append((dataset, raw.count(), read_layer(spark, silver_root, dataset).count(), True))
    return spark.createDataFrame(rows, "dataset string, bronzeRows bigint, silverRows bigint, passed boolean")


def run_gold(spark: SparkSession, silver: dict[str, DataFrame], gold_root: str) -> DataFrame:
    """Build and write movie, genre, user and content-feature tables, in that order.

    Genre metrics and content features are built from the written movie
    metrics.  Returns (tableName, rowCount) of each written table.
    """
    mm = materialize(metrics.movie_metrics(silver["movies"], silver["ratings"]), gold_root, "movie_metrics")
    write_layer(metrics.genre_metrics(mm), gold_root, "genre_metrics")
    write_layer(metrics.user_preferences(silver["movies"], silver["ratings"]), gold_root, "user_preferences")
    write_layer(metrics.recommendation_features(mm, silver["tags"]), gold_root, "recommendation_features")
    counts = [(name, read_layer(spark, gold_root, name).count()) for name in GOLD_TABLES]
    return spark.createDataFrame(counts, "tableName string, rowCount bigint")


def build_vector_table(spark: SparkSession, vectors_df: DataFrame, metrics_df: DataFrame, root: str) -> DataFrame:
    """Write the unit-vector table with movie metrics and return it as read back."""
    return materialize(vectors.vector_store(vectors_df, metrics_df), root, "movie_vectors")


def run_refresh(
    spark: SparkSession,
    sources: dict[str, str],
    vectors_df: DataFrame,
    requests: DataFrame,
    query_vectors: DataFrame,
    root: str,
) -> DataFrame:
    """Rebuild every layer under ``root``, each from the one stored before it, then answer all requests from them.

    Returns (layer, tableName, rowCount) of each stored table.
    """
    run_bronze(spark, sources, f"{root}/bronze")
    run_silver(spark, {d: read_layer(spark, f"{root}/bronze", d) for d in DATASET_ORDER}, f"{root}/silver")
    run_gold(spark, {d: read_layer(spark, f"{root}/silver", d) for d in ("movies", "ratings", "tags")}, f"{root}/gold")
    build_vector_table(spark, vectors_df, read_layer(spark, f"{root}/gold", "movie_metrics"), f"{root}/vectors")
    answers = hybrid.hybrid_recommend(stored_inputs(spark, root, query_vectors), requests)
    write_layer(answers, f"{root}/answers", "recommendations")
    stored = {"bronze": DATASET_ORDER, "silver": DATASET_ORDER, "gold": GOLD_TABLES, "vectors": ["movie_vectors"], "answers": ["recommendations"]}
    counts = [(layer, name, read_layer(spark, f"{root}/{layer}", name).count()) for layer, names in stored.items() for name in names]
    return spark.createDataFrame(counts, "layer string, tableName string, rowCount bigint")


SERVING_TABLES = [("gold", "movie_metrics"), ("gold", "recommendation_features"), ("silver", "ratings"), ("vectors", "movie_vectors")]


def serve_requests(spark: SparkSession, root: str, requests: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """Answer a batch of requests from the layers that a refresh stored under ``root``, and store the answers there (``answers/served``).

    No layer is rebuilt.  Stops with the names of all stored tables that are missing.  See ``hybrid.answer_requests``.
    """
    missing = [f"{layer}/{name}" for layer, name in SERVING_TABLES if not path_exists(spark, layer_path(f"{root}/{layer}", name))]
    if missing:
        raise FileNotFoundError(f"no stored table under {root}: {', '.join(missing)}")
    return materialize(hybrid.answer_requests(stored_inputs(spark, root, query_vectors), requests), f"{root}/answers", "served")


# -- jobs over a folder of raw tables ------------------------------------------------

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four raw datasets as bronze tables with a profile per dataset."""
    sources = {d: table_path(data_dir, RAW_TABLES[d]) for d in DATASET_ORDER}
    return run_bronze(spark, sources, job_dir(spark, "bronze", stable_key(data_dir)))


def silver_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and gate the four datasets, writing each silver table that passes."""
    bronze = {d: read_raw(spark, data_dir, d) for d in DATASET_ORDER}
    return run_silver(spark, bronze, job_dir(spark, "silver", stable_key(data_dir)))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four gold tables from the cleaned datasets and report their row counts."""
    silver = {d: cleaning.CLEANERS[d](read_raw(spark, data_dir, d)) for d in ("movies", "ratings", "tags")}
    return run_gold(spark, silver, job_dir(spark, "gold", stable_key(data_dir)))


def vector_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the searchable unit-vector table and return the rows read back."""
    mm = metrics.movie_metrics(
        cleaning.clean_movies(read_raw(spark, data_dir, "movies")),
        cleaning.clean_ratings(read_raw(spark, data_dir, "ratings")),
    )
    root = job_dir(spark, "vectors", stable_key(data_dir))
    return build_vector_table(spark, read_table(spark, data_dir, "movie_vectors"), mm, root)


def compact_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every movie's unit vector in an eighth of its size (``codes``), with the points that codes stand for (``codebook``)."""
    store, root = vector_store_build(spark, data_dir), job_dir(spark, "compact_vectors", stable_key(data_dir))
    return materialize(codes.encode(store, codes.learn_codebook(store.select("embedding"), root)), root, "codes")


def refresh_and_serve(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all layers from the raw tables and answer every request from the stored tables."""
    return run_refresh(
        spark,
        {d: table_path(data_dir, RAW_TABLES[d]) for d in DATASET_ORDER},
        read_table(spark, data_dir, "movie_vectors"),
        read_table(spark, data_dir, "rec_requests"),
        read_table(spark, data_dir, "query_vectors"),
        root or job_dir(spark, "refresh", stable_key(data_dir)),
    )
