"""Train models on earlier films and predict outcomes for a holdout set of later releases."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.frames import derive, project
from boxreel.functions.sql import array_of, literal
from boxreel.operators.ordering import exact_quantiles
from boxreel.plans.studies.models import LOG_BUDGET
from boxreel.plans.studies.release_data import build_release_dataset
from boxreel.plans.studies.scores import CRITIC_WINDOW, USER_WINDOW, ScoreWindow
from boxreel.runtime import materialize_and_measure, create_small_table
from boxreel.sources.store import Store

HOLDOUT_START_DATE = date(2020, 1, 1)


@dataclass(frozen=True)
class _Split:
    """Training and holdout sets with a ``target`` column and features as array ``x`` and vector ``features``."""

    training: DataFrame
    held_out: DataFrame
    training_films: int

    @classmethod
    def of(
        cls,
        films: DataFrame,
        target: str,
        figures: Sequence[str],
        windows: Sequence[ScoreWindow],
        held_out_from: date,
    ) -> "_Split":
        """Build features and split films by release date.

        Scores are centred on the training mean and shrunk towards zero, more strongly for films with fewer reviews.
        """
        score_columns = [
            column for window in windows for column in (window.mean, window.count)
        ]
        df = project(
            films,
            "movie_id",
            "reldate",
            *figures,
            *score_columns,
            target=f"double({target})",
        )
        df, stats = materialize_and_measure(
            df.withColumn("trains", F.col("reldate") < held_out_from),
            films="count_if(trains)",
            **{
                window.source: f"nvl(avg(IF(trains, {window.mean}, NULL)), 0)"
                for window in windows
            },
        )
        score_exprs = [
            f"nvl(({w.mean} - {literal(stats[w.source])}) * {w.count} / ({w.count} + 1), 0)"
            for w in windows
        ]
        df = derive(df, x=array_of([*figures, *score_exprs])).withColumn(
            "features", array_to_vector("x")
        )
        return cls(df.where("trains"), df.where("NOT trains"), stats["films"])


def _linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel,
) -> str:
    """Return the linear predictor as SQL over ``x``, so scoring uses codegen and avoids serializing the model."""
    terms = (
        f"{literal(weight)} * x[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    )
    # Cast the intercept from a string: it is infinite for single-class training data, and infinity has no SQL literal.
    return f"(double('{model.intercept}') + {' + '.join(terms)})"


def predict_opening_revenue(
    spark: SparkSession, warehouse: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict log opening revenue for holdout films from budget, theatre count and early critic scores."""
    films = build_release_dataset(Store(spark, warehouse), [CRITIC_WINDOW])
    feature_columns = [LOG_BUDGET, "log_theatre_count"]
    split = _Split.of(
        films,
        "log_opening_weekend_revenue",
        feature_columns,
        [CRITIC_WINDOW],
        held_out_from,
    )
    estimator = LinearRegression(labelCol="target", solver="normal", regParam=1e-6)
    prediction_expr = (
        _linear_predictor_sql(estimator.fit(split.training))
        if split.training_films
        else "double(NULL)"
    )
    return project(
        split.held_out, "movie_id", actual="target", predicted=prediction_expr
    )


def predict_long_run(
    spark: SparkSession, warehouse: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each holdout film's run length exceeds the training median.

    Uses log opening revenue and the critic and user scores as features.
    """
    films = build_release_dataset(Store(spark, warehouse)).where(
        f"{USER_WINDOW.mean} IS NOT NULL"
    )
    split = _Split.of(
        films,
        "avg_run_per_theatre",
        ["log_opening_weekend_revenue"],
        [CRITIC_WINDOW, USER_WINDOW],
        held_out_from,
    )
    if not split.training_films:
        return create_small_table(
            spark, [], "movie_id bigint, long_run boolean, probability double"
        )

    (median,) = exact_quantiles(split.training, "target", {"median": 0.5}).first()
    is_long_run = f"target > {literal(median)}"
    labelled_df = derive(split.training, label=f"double({is_long_run})")
    odds = f"exp({_linear_predictor_sql(LogisticRegression(family='binomial', regParam=0.01).fit(labelled_df))})"
    return project(
        split.held_out,
        "movie_id",
        long_run=is_long_run,
        probability=f"1 - 1 / (1 + {odds})",
    )
