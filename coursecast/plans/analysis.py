"""Feature and statistics jobs over the course summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursecast.config import DEFAULTS
from coursecast.operators import features as FT
from coursecast.operators import insights as IN
from coursecast.operators import statistics as ST
from coursecast.operators import summary as S
from coursecast.plans.outputs import materialize, run_folder, write_table
from coursecast.plans.summaries import load_course_summary
from coursecast.sources.tables import read_table


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = load_course_summary(spark, data_dir)
    return FT.enriched_summary(summary, S.category_benchmarks(summary))


def course_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The per-course feature table, written as a table and read back."""
    summary = load_course_summary(spark, data_dir)
    features = FT.course_features(summary, S.category_benchmarks(summary))
    return write_table(spark, features, run_folder(spark, "course_features", output), "course_features")


def feature_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses per price band, duration bucket, rating tier, experience bucket and match flag."""
    return FT.feature_band_counts(_enriched(spark, data_dir))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictor matrix of every course in long form."""
    enriched = materialize(spark, _enriched(spark, data_dir), "enriched_summary")
    return FT.design_matrix_long(enriched, FT.fit_vocabulary(enriched))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split of the training courses."""
    settings = DEFAULTS.models
    rows = FT.training_rows(_enriched(spark, data_dir)).select("course_id")
    return FT.split_train_test(rows, settings.test_fraction, settings.seed).select("course_id", "is_test")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-row mean and scale of the nine scaled predictors."""
    settings = DEFAULTS.models
    rows = materialize(spark, FT.training_rows(_enriched(spark, data_dir)), "training_rows")
    split = FT.split_train_test(rows, settings.test_fraction, settings.seed)
    return FT.scaling_statistics(split.where(~F.col("is_test")))


def enrollment_revenue_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen equal-width bins of course enrollments and revenue."""
    return ST.histograms(load_course_summary(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves of course enrollments and revenue."""
    return ST.density_curves(load_course_summary(spark, data_dir))


def duration_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of enrollments on duration."""
    return ST.trend_line(load_course_summary(spark, data_dir))


def duration_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% band around the duration trend line."""
    summary = materialize(spark, load_course_summary(spark, data_dir), "course_summary")
    return ST.trend_band(summary)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the seven course measures."""
    return ST.correlation_matrix(load_course_summary(spark, data_dir))


def _zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = materialize(spark, load_course_summary(spark, data_dir), "course_summary")
    return ST.zscores(summary)


def zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard scores of the seven measures for every course."""
    return _zscores(spark, data_dir)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the standardised measures."""
    return ST.box_stats(materialize(spark, load_course_summary(spark, data_dir), "course_summary"))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses beyond the box-plot fences, per measure."""
    return ST.outlier_rows(materialize(spark, load_course_summary(spark, data_dir), "course_summary"))


def category_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and price band: courses, mean enrollments and revenue, and the best band."""
    return IN.category_price_response(_enriched(spark, data_dir))


def instructor_match_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course results by the instructor's domain match and experience."""
    return IN.instructor_match_impact(_enriched(spark, data_dir))


def recommend_instructors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k strongest instructors in each proposal's field."""
    return IN.recommend_instructors(read_table(spark, data_dir, "proposals"), read_table(spark, data_dir, "instructors"), k)


def _first_courses(df: DataFrame, n: int) -> DataFrame:
    """The first n rows by course id with their position from 1."""
    # the window sees these n rows only
    return df.orderBy("course_id").limit(n).withColumn(
        "position", F.row_number().over(Window.orderBy("course_id")).cast("int")
    )


def preview_course_features(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The features of the first n courses, computed over the whole catalogue and feed."""
    return _first_courses(_enriched(spark, data_dir), n).select(
        "position", "course_id", "course_name", "course_category", "price_band", "instructor_quality",
        "expertise_match", "revenue_per_enrollment", "category_avg_revenue", "past_enrollment_count",
    )


def preview_training_matrix(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The predictors of the first n training courses in long form, scaled as the models see them."""
    settings = DEFAULTS.models
    enriched = materialize(spark, _enriched(spark, data_dir), "enriched_summary")
    split = FT.split_train_test(FT.training_rows(enriched), settings.test_fraction, settings.seed)
    train = materialize(spark, split.where(~F.col("is_test")), "train_rows")
    first = _first_courses(train, n)
    values = FT.design_matrix_long(first, FT.fit_vocabulary(enriched)).join(first.select("course_id", "position"), "course_id")
    scaled = values.join(FT.scaling_statistics(train), "feature", "left")  # one row per scaled predictor
    value = F.when(F.col("scale").isNotNull(), (F.col("value") - F.col("mean")) / F.col("scale")).otherwise(F.col("value"))
    return scaled.select("position", "course_id", "feature", value.alias("value"))
