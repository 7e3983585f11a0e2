"""Analyse how the word features of critic reviews relate to each other and to the score.

Null, NaN and infinite values are all treated as missing.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.dates import month_name
from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import array_of, is_finite, literal, quoted
from boxreel.operators.approx_ranks import approx_spearman
from boxreel.operators.clustering import compute_cluster_profiles
from boxreel.operators.correlation import pearson_and_spearman, rank_variables
from boxreel.operators.profiling import approx_numeric_summary
from boxreel.operators.wide import pairwise_moments, wide_least_squares
from boxreel.plans.studies.forecasts import HOLDOUT_START_DATE
from boxreel.schemas import WIDE_REVIEW_BASE_COLUMNS, WIDE_REVIEWS
from boxreel.sources.store import Store

SCORE_COLUMN = "idvscore"

_WORD_BUCKETS = 512


def _read_wide_reviews(spark: SparkSession, source: str) -> tuple[DataFrame, list[str]]:
    """Return the wide review table and the names of its word feature columns."""
    reviews = Store(spark, source).read(WIDE_REVIEWS)
    return reviews, [
        column for column in reviews.columns if column not in WIDE_REVIEW_BASE_COLUMNS
    ]


def feature_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute Pearson correlations among the score and all features, using pairwise-complete rows."""
    reviews, features = _read_wide_reviews(spark, source)
    moments = pairwise_moments(reviews, [SCORE_COLUMN, *features])
    return moments.table.selectExpr(
        "col_x", "col_y", "n", f"{moments.r('x', 'y')} AS r"
    )


def approx_spearman_matrix(
    spark: SparkSession, source: str, max_error: float = 0.02
) -> DataFrame:
    """Approximate the Spearman correlations among the score and all features to within ``max_error``."""
    reviews, features = _read_wide_reviews(spark, source)
    return approx_spearman(reviews, [SCORE_COLUMN, *features], max_error)


def feature_score_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank features by the absolute value of their exact Spearman correlation with the score."""
    reviews, features = _read_wide_reviews(spark, source)
    correlations = pearson_and_spearman(
        reviews, [(feature, SCORE_COLUMN) for feature in features]
    )
    ranked = rank_variables(
        correlations.withColumnRenamed("col_x", "feature"),
        "round(abs(spearman_r), 9)",
        "feature",
    )
    return ranked.select("feature", "rank", "n", "spearman_r", "pearson_r")


def feature_score_regression(spark: SparkSession, source: str) -> DataFrame:
    """Fit a multiple linear regression of the score on all features, using only complete rows."""
    reviews, features = _read_wide_reviews(spark, source)
    return wide_least_squares(reviews, SCORE_COLUMN, features)


def approx_describe_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles of the score and each feature."""
    reviews, features = _read_wide_reviews(spark, source)
    return approx_numeric_summary(reviews, [SCORE_COLUMN, *features])


def cluster_review_styles(
    spark: SparkSession, source: str, styles: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster reviews by writing style and return the feature profile of each cluster."""
    return compute_cluster_profiles(
        *_read_wide_reviews(spark, source), k=styles, seed=seed
    )


def _with_model_inputs(
    reviews: DataFrame, features: list[str], train_df: DataFrame
) -> DataFrame:
    """Add a ``features`` vector that combines the numeric word features with a hashed binary bag of words.

    Numeric features get a scaled asinh transform, which leaves percentages nearly unchanged and compresses
    large counts while keeping values distinct. Missing values are imputed with the training mean.
    """
    scale_expr = (
        f"IF({is_finite('value')}, 100 * sign(value) * asinh(abs(value) / 100), NULL)"
    )
    scaled_values = (
        f"transform({array_of(map(quoted, features))}, value -> {scale_expr})"
    )
    exploded = train_df.selectExpr(f"posexplode({scaled_values}) AS (i, value)")
    means = array_of(
        literal(mean or 0)
        for _, mean in sorted(aggregate(exploded, ["i"], mean="avg(value)").collect())
    )
    imputed_vector = array_to_vector(
        F.expr(f"zip_with({scaled_values}, {means}, (value, mean) -> nvl(value, mean))")
    )
    tokens = F.regexp_extract_all(F.coalesce("rev", F.lit("")), F.lit(r"\p{L}+"), 0)
    prepared = reviews.withColumns({"numbers": imputed_vector, "words": tokens})
    stages = [
        VectorSizeHint(
            inputCol="numbers", size=len(features), handleInvalid="optimistic"
        ),
        HashingTF(
            inputCol="words",
            outputCol="word_flags",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        VectorAssembler(inputCols=["numbers", "word_flags"], outputCol="features"),
    ]
    return PipelineModel(stages).transform(prepared)


def predict_missing_review_scores(
    spark: SparkSession, source: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict missing critic scores from text and features, using ridge regression trained on earlier reviews.

    Scored reviews dated ``held_out_from`` or later form a holdout set and are also predicted, to evaluate accuracy.
    """
    reviews, features = _read_wide_reviews(spark, source)
    reviews = derive(
        reviews.withColumn("is_late", month_name("datep") >= held_out_from),
        actual=f"IF({SCORE_COLUMN} BETWEEN 0 AND 100, double({SCORE_COLUMN}), NULL)",
        split="CASE WHEN actual IS NULL THEN 'missing' WHEN is_late THEN 'held_out' ELSE 'training' END",
    )
    is_training = "split = 'training'"
    output_columns = ["url", "reviewer", "datep", "split", "actual"]
    if reviews.where(is_training).isEmpty():
        return project(reviews, *output_columns, predicted="double(NULL)")
    prepared = _with_model_inputs(reviews, features, reviews.where(is_training)).select(
        *output_columns, "features"
    )
    model = LinearRegression(labelCol="actual", solver="normal", regParam=2.0).fit(
        prepared.where(is_training)
    )
    predictions = model.transform(prepared.where(f"NOT {is_training}"))
    return project(
        predictions, *output_columns, predicted="greatest(0D, least(100D, prediction))"
    )
