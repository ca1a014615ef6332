"""Rating activity by month, in summaries that add up.

A month's summary holds counts, sketches of its users and movies, and how many ratings went to movies of each age.
Summaries of several months merge into that of a year without reading ratings again, and a user active
in many months still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**12 registers: distinct counts are off by 1.6% as a rule.
SKETCH_BITS = 12


def monthly_summaries(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per month (UTC) with ratings: month, ratingCount, ratingSum, users, movies (sketches) and ages (age, n)."""
    day = F.date_add(F.to_date(F.lit("1970-01-01")), F.floor(F.col("sourceTimestamp") / 86_400).cast("int"))
    rows = ratings.withColumn("month", F.date_format(day, "yyyy-MM"))
    sums = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratingCount"), F.sum("rating").alias("ratingSum"),
        F.hll_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("users"), F.hll_sketch_agg("movieId", F.lit(SKETCH_BITS)).alias("movies"))
    dated = rows.groupBy("month", "movieId").agg(F.count(F.lit(1)).alias("n")).join(movies.where("releaseYear is not null").select("movieId", "releaseYear"), "movieId")
    ages = dated.groupBy("month", (F.substring("month", 1, 4).cast("int") - F.col("releaseYear")).alias("age")).agg(F.sum("n").alias("n"))
    return sums.join(ages.groupBy("month").agg(F.collect_list(F.struct("age", "n")).alias("ages")), "month", "left")


def activity_history(summaries: DataFrame) -> DataFrame:
    """Activity of every month, every year and all time: period, counts, mean, distinct users and movies, median and 90% age."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    rows = summaries.withColumn("period", F.explode(periods))
    sums = rows.groupBy("period").agg(
        F.sum("ratingCount").alias("ratingCount"), (F.sum("ratingSum") / F.sum("ratingCount")).alias("averageRating"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("distinctUsers"), F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("distinctMovies"))
    ages = rows.select("period", F.explode("ages").alias("a")).groupBy("period", F.col("a.age").alias("age")).agg(F.sum("a.n").alias("n"))
    # A period has as many rows here as movies have different ages.
    period = Window.partitionBy("period")
    reached = ages.select("period", "age", F.sum("n").over(period.orderBy("age")).alias("reached"), F.sum("n").over(period).alias("total"))
    quantile = lambda percent: F.min(F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("age"))).cast("double")
    return sums.join(reached.groupBy("period").agg(quantile(50).alias("medianAge"), quantile(90).alias("p90Age")), "period", "left")
