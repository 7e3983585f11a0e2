"""Rater bias and inter-rater agreement analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.frames import project
from boxreel.operators.agreement import compute_rater_agreement
from boxreel.operators.effects import fit_two_way_effects
from boxreel.operators.joins import join_skewed
from boxreel.schemas import EXPERT_REVIEWS, USER_REVIEWS
from boxreel.sources.store import Store


def critic_adjusted_scores(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Adjust film scores for critic bias so that they are comparable across films.

    Writes the scores to ``adjusted_scores`` and each critic's bias to ``critic_effects``.
    """
    reviews = Store(spark, warehouse).read(EXPERT_REVIEWS.name)
    effects = fit_two_way_effects(
        reviews, "movie_id", "reviewer_normalized", "idvscore"
    )
    adjusted_score = (F.col("effect") + effects.mean).alias("adjusted_score")
    tables = {
        "adjusted_scores": effects.items.select(
            "movie_id", F.expr("n AS reviews"), "raw_mean", adjusted_score
        ),
        "critic_effects": effects.raters.withColumnRenamed("n", "reviews"),
    }
    return Store(spark, output).publish(tables).read("adjusted_scores")


def critic_agreement(
    spark: SparkSession, warehouse: str, min_films: int = 5
) -> DataFrame:
    """Compute agreement for each pair of critics, using their latest scores for the films both reviewed."""
    reviews = (
        Store(spark, warehouse).read(EXPERT_REVIEWS.name).where("idvscore IS NOT NULL")
    )
    latest_scores = reviews.groupBy("movie_id", "reviewer_normalized").agg(
        F.max_by("idvscore", "review_date")
    )
    return compute_rater_agreement(
        latest_scores.toDF("item", "rater", "score"), min_films
    ).selectExpr(
        "rater_a AS critic_a",
        "rater_b AS critic_b",
        "shared AS films",
        "mean_gap",
        "mean_abs_gap",
        "round(r, 9) AS r",
    )


def predict_user_scores(
    spark: SparkSession,
    warehouse: str,
    held_out_from_day: int = 25,
    tolerance: float = 0.001,
) -> DataFrame:
    """Predict user scores as the global mean plus a film effect and a user effect.

    Reviews from day ``held_out_from_day`` of each month onwards are held out and predicted. The model
    is trained on the rest until every effect has converged to within ``tolerance``.
    """
    reviews = (
        Store(spark, warehouse).read(USER_REVIEWS.name).where("idvscore IS NOT NULL")
    )
    is_holdout = F.dayofmonth("datep") >= held_out_from_day
    train_df = reviews.where(~is_holdout)
    min_score, max_score = train_df.agg(F.min("idvscore"), F.max("idvscore")).first()
    effects = fit_two_way_effects(
        train_df, "movie_id", "reviewer", "idvscore", penalty=2.0, tolerance=tolerance
    )
    film_effects = project(effects.items, "movie_id", appeal="effect")
    holdout_df = join_skewed(
        reviews.where(is_holdout), film_effects, ["movie_id"], "left"
    )
    holdout_df = join_skewed(
        holdout_df,
        project(effects.raters, "reviewer", habit="effect"),
        ["reviewer"],
        "left",
    )
    raw_prediction = F.expr("nvl(appeal, 0) + nvl(habit, 0)") + effects.mean
    clipped_prediction = F.greatest(
        F.lit(min_score), F.least(F.lit(max_score), raw_prediction)
    )
    return holdout_df.select(
        "review_id", "idvscore", clipped_prediction.alias("predicted")
    )
