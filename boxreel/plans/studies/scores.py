"""Per-film review scores aggregated over date windows relative to the release date."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from boxreel.functions.frames import aggregate, derive, project, union_labelled
from boxreel.operators.changes import compute_updated_totals
from boxreel.operators.joins import join_skewed, prefilter_by_keys
from boxreel.operators.ordering import quantile_from_totals_sql
from boxreel.plans.warehouse.children import USER_REVIEW_LOAD
from boxreel.plans.warehouse.load import open_warehouse
from boxreel.runtime import run_in_parallel, materialize
from boxreel.schemas import (
    EXPERT_REVIEWS,
    MOVIE,
    USER_FEED,
    USER_REVIEWS,
    WAREHOUSE_NAMES,
)
from boxreel.sources.store import Snapshot, Store


@dataclass(frozen=True)
class ScoreWindow:
    """A review source and the inclusive range of days, relative to release, over which to average its scores."""

    source: str
    table: str
    date_column: str
    first_day: int
    last_day: int

    @property
    def mean(self) -> str:
        return f"{self.source}score_mean"

    @property
    def count(self) -> str:
        return f"{self.source}s_n"

    @property
    def total(self) -> str:
        return f"{self.source}score_sum"

    @property
    def day_table(self) -> str:
        return f"{self.source}_score_days"

    def read(self, warehouse: Snapshot) -> DataFrame:
        """Read the pre-aggregated ``day_sums`` if they exist and are up to date, otherwise the reviews."""
        source_fingerprint = warehouse.facts(self.day_table).get("sums_up")
        is_current = source_fingerprint and source_fingerprint == warehouse.fingerprint(
            [self.table]
        )
        return warehouse.read(self.day_table if is_current else self.table)

    def day_sums(self, reviews: DataFrame) -> DataFrame:
        """Return the score count ``n`` and sum ``total`` per film and day."""
        scored = reviews.where("idvscore IS NOT NULL")
        return aggregate(
            scored, ["movie_id", self.date_column], n="count(*)", total="sum(idvscore)"
        )

    def between(self, first_day: int, last_day: int) -> "ScoreWindow":
        return replace(self, first_day=int(first_day), last_day=int(last_day))

    def dated_scores(self, reviews: DataFrame, films: DataFrame) -> DataFrame:
        """Return all scores of known films as (movie_id, n, total, day_offset), each row representing ``n`` scores.

        Each score is shuffled at most once, and skewed films are spread over several tasks. Also accepts
        ``day_sums`` in place of the reviews; with one row per film and day, these need no skew handling.
        """
        release_dates = films.select("movie_id", "reldate")
        if "idvscore" in reviews.columns:
            scored = reviews.where("idvscore IS NOT NULL").select(
                "movie_id", self.date_column, "idvscore"
            )
            joined = derive(
                join_skewed(scored, release_dates, ["movie_id"]),
                n="1L",
                total="bigint(idvscore)",
            )
        else:
            joined = reviews.join(release_dates, "movie_id")
        return project(
            joined,
            "movie_id",
            "n",
            "total",
            day_offset=f"datediff({self.date_column}, reldate)",
        )

    def totals(self, reviews: DataFrame, films: DataFrame) -> DataFrame:
        """Return each film's score sum and count in the window. Unlike means, these can be updated incrementally."""
        in_window = self.dated_scores(reviews, films).where(
            f"day_offset BETWEEN {self.first_day} AND {self.last_day}"
        )
        return aggregate(
            in_window, ["movie_id"], **{self.total: "sum(total)", self.count: "sum(n)"}
        )

    def with_mean(self, totals: DataFrame) -> DataFrame:
        return derive(totals, **{self.mean: f"{self.total} / {self.count}"})

    def scores(self, reviews: DataFrame, films: DataFrame) -> DataFrame:
        """Return the score mean and count for each film with at least one score in the window."""
        return self.with_mean(self.totals(reviews, films)).select(
            "movie_id", self.mean, self.count
        )


CRITIC_WINDOW = ScoreWindow(
    "critic", EXPERT_REVIEWS.name, "review_date", first_day=-7, last_day=3
)
USER_WINDOW = ScoreWindow("user", USER_REVIEWS.name, "datep", first_day=4, last_day=28)

USER_SCORE_TABLE = "user_window_scores"


def all_time_scores(reviews: DataFrame, side: ScoreWindow) -> DataFrame:
    """Return each film's score mean and count across all review dates."""
    scored = reviews.where("idvscore IS NOT NULL")
    return aggregate(
        scored, ["movie_id"], **{side.mean: "avg(idvscore)", side.count: "count(*)"}
    )


def critic_window_scores(
    spark: SparkSession, warehouse: str, days_before: int = 7, days_after: int = 3
) -> DataFrame:
    """Return each film's mean critic score over an inclusive window around its release date."""
    window = CRITIC_WINDOW.between(-days_before, days_after)
    return window.scores(*Store(spark, warehouse).read_all(window.table, MOVIE.name))


def user_window_scores(
    spark: SparkSession, warehouse: str, start_after: int = 3, end_after: int = 28
) -> DataFrame:
    """Return each film's mean user score more than ``start_after`` and at most ``end_after`` days after release."""
    window = USER_WINDOW.between(start_after + 1, end_after)
    return window.scores(*Store(spark, warehouse).read_all(window.table, MOVIE.name))


def _compute_score_changes(old_scores: DataFrame, added: DataFrame) -> DataFrame:
    old_totals = project(
        prefilter_by_keys(old_scores, added, ["movie_id"]),
        "movie_id",
        n=USER_WINDOW.count,
        total=USER_WINDOW.total,
    )
    return project(
        added.join(old_totals, "movie_id", "left"),
        "movie_id",
        old_n="nvl(n, 0)",
        old_mean="total / n",
        new_n=f"old_n + {USER_WINDOW.count}",
        new_mean=f"(nvl(total, 0) + {USER_WINDOW.total}) / new_n",
    )


def refresh_window_scores(
    spark: SparkSession, staging: str, warehouse: str | None = None
) -> DataFrame:
    """Load a delivery's user reviews, incrementally update the window scores and return the changed films.

    Only the inserted reviews are aggregated. The score table is first rebuilt from the stored
    reviews if it is missing, or stale relative to the film or review table. Without a
    ``warehouse`` this is a dry run.
    """
    delivery = Store(spark, staging)
    input_tables = [USER_WINDOW.table, MOVIE.name]
    target = open_warehouse(delivery, warehouse)
    if target.notes.get(USER_SCORE_TABLE) != target.fingerprint(input_tables):
        target.publish(
            {
                USER_SCORE_TABLE: USER_WINDOW.with_mean(
                    USER_WINDOW.totals(*target.read_all(*input_tables))
                )
            }
        )

    old_scores, films = target.read_all(USER_SCORE_TABLE, MOVIE.name)
    with target.new_version() as draft:
        inserted = USER_REVIEW_LOAD.load(draft, delivery.read(USER_FEED.table), films)
        added_totals = materialize(USER_WINDOW.totals(inserted, films))
        updated_scores = USER_WINDOW.with_mean(
            compute_updated_totals(
                old_scores.drop(USER_WINDOW.mean), added_totals, ["movie_id"]
            )
        )
        run_in_parallel(
            spark,
            [
                lambda: draft.upsert(USER_SCORE_TABLE, updated_scores, ["movie_id"]),
                lambda: draft.write(
                    "user_score_changes",
                    _compute_score_changes(old_scores, added_totals),
                ),
            ],
        )
        draft.notes[USER_SCORE_TABLE] = draft.fingerprint(input_tables)
    return target.read("user_score_changes")


def score_curve_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return review volume and scores by day relative to release, to help choose window bounds."""
    tables = Store(spark, warehouse).read_by_name(
        [MOVIE.name, USER_WINDOW.table, CRITIC_WINDOW.table]
    )
    scores_by_source = {
        window.source: window.dated_scores(tables[window.table], tables[MOVIE.name])
        for window in (USER_WINDOW, CRITIC_WINDOW)
    }
    daily_totals = aggregate(
        union_labelled("source", scores_by_source),
        ["source", "day_offset"],
        reviews="sum(n)",
        films="count(DISTINCT movie_id)",
        total="sum(total)",
    )
    # These window partitions stay small because they hold only one row per day.
    running_window = "OVER (PARTITION BY source ORDER BY day_offset)"
    return derive(
        daily_totals,
        mean_score="total / reviews",
        running_mean=f"sum(total) {running_window} / sum(reviews) {running_window}",
        running_share=f"sum(reviews) {running_window} / sum(reviews) OVER (PARTITION BY source)",
    ).drop("total")


def _user_score_summary(reviews: DataFrame) -> DataFrame:
    """Summarize user scores per film. The median uses a histogram, so the score scale bounds window partition size."""
    histogram = derive(
        aggregate(
            reviews.where("idvscore IS NOT NULL"),
            ["movie_id", "idvscore"],
            n="count(*)",
        ),
        before="sum(n) OVER (PARTITION BY movie_id ORDER BY idvscore) - n",
        total="sum(n) OVER (PARTITION BY movie_id)",
    )
    return aggregate(
        histogram,
        ["movie_id"],
        users_n="sum(n)",
        userscore_mean="sum(n * idvscore) / sum(n)",
        userscore_median=quantile_from_totals_sql("idvscore", 0.5),
    )


def film_scorecard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one summary row per film, with its revenue ratios and all-time critic and user scores."""
    films, performance, distribution, user_reviews, critic_reviews = Store(
        spark, warehouse
    ).read_all(*WAREHOUSE_NAMES)
    revenues = project(
        films.join(performance.alias("p"), "movie_id", "left").join(
            distribution.alias("d"), "movie_id", "left"
        ),
        "movie_id",
        "theatre_count",
        worldwide="double(worldwide_box_office)",
        opening="coalesce(d.opening_weekend_revenue, p.opening_weekend_revenue)",
    )
    ratios = project(
        revenues,
        "movie_id",
        opening_weekend_revenue="opening",
        opening_per_theatre="try_divide(double(opening), theatre_count)",
        worldwide_per_theatre="try_divide(worldwide, theatre_count)",
        multiplier="IF(worldwide * opening > 0, try_divide(worldwide, opening), NULL)",
    )
    scorecard = ratios.join(
        all_time_scores(critic_reviews, CRITIC_WINDOW), "movie_id", "left"
    )
    scorecard = scorecard.join(
        _user_score_summary(user_reviews), "movie_id", "left"
    ).fillna(0, [CRITIC_WINDOW.count, USER_WINDOW.count])
    return scorecard.select(
        *ratios.columns,
        CRITIC_WINDOW.count,
        USER_WINDOW.count,
        CRITIC_WINDOW.mean,
        USER_WINDOW.mean,
        "userscore_median",
    )
