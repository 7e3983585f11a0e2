"""Budget study: correlate production budget with theatre count, opening revenue and run length."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.frames import derive, project
from boxreel.functions.numbers import money, whole_count
from boxreel.functions.sql import literal, stack_rows
from boxreel.functions.text import matches
from boxreel.operators.correlation import (
    compute_pair_moments,
    pearson_and_spearman,
    pearson_test,
)
from boxreel.operators.moments import Moments
from boxreel.runtime import materialize
from boxreel.schemas import DISTRIBUTION, PERFORMANCE, SALES_FEED
from boxreel.sources.store import Snapshot, Store

BUDGET_COLUMN = "production_budget"
RUN_LENGTH_COLUMN = "avg_run_per_theatre"
OUTCOMES = ("theatre_count", "opening_weekend_revenue", RUN_LENGTH_COLUMN)


@dataclass(frozen=True)
class BudgetFigures:
    """Budget and outcome values for films with a non-null budget, plus the source of the run length."""

    rows: DataFrame
    run_source: str

    @classmethod
    def of(cls, performance: DataFrame, distribution: DataFrame) -> "BudgetFigures":
        """Join the performance and distribution tables.

        Older distribution schemas have no run length column, so opening revenue per theatre is used as a proxy.
        """
        columns = set(distribution.columns)
        if not columns & {RUN_LENGTH_COLUMN, "theatre_count"}:
            raise ValueError(
                f"distribution has neither {RUN_LENGTH_COLUMN} nor the theatre_count to derive it from."
            )
        distribution_revenue = (
            "d.opening_weekend_revenue"
            if "opening_weekend_revenue" in columns
            else "NULL"
        )
        opening_revenue = (
            f"double(coalesce({distribution_revenue}, p.opening_weekend_revenue))"
        )
        run_length = (
            RUN_LENGTH_COLUMN
            if RUN_LENGTH_COLUMN in columns
            else f"try_divide({opening_revenue}, theatre_count)"
        )
        rows = project(
            performance.where(f"{BUDGET_COLUMN} IS NOT NULL")
            .alias("p")
            .join(distribution.alias("d"), "movie_id"),
            production_budget=f"double({BUDGET_COLUMN})",
            theatre_count=(
                "double(theatre_count)"
                if "theatre_count" in columns
                else "double(NULL)"
            ),
            opening_weekend_revenue=opening_revenue,
            avg_run_per_theatre=f"double({run_length})",
        )
        return cls(
            rows, "stored" if RUN_LENGTH_COLUMN in columns else "opening_per_theatre"
        )

    @classmethod
    def read(cls, warehouse: Snapshot) -> "BudgetFigures":
        """Read and join the warehouse tables, materializing the result for reuse."""
        figures = cls.of(*warehouse.read_all(PERFORMANCE.name, DISTRIBUTION.name))
        return cls(materialize(figures.rows), figures.run_source)


def budget_moments(figures: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> Moments:
    """Compute moments for each (budget, outcome) pair, using pairwise-complete rows."""
    return compute_pair_moments(
        figures, [(BUDGET_COLUMN, outcome) for outcome in outcomes]
    )


def budget_tests(moments: Moments) -> DataFrame:
    return pearson_test(moments).selectExpr("col_y AS variable", "n", "r", "p")


def budget_matrices(figures: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman matrices on pairwise-complete rows, rounded to three decimals."""
    films = figures.where(f"coalesce({', '.join(OUTCOMES)}) IS NOT NULL")
    pairs = list(combinations_with_replacement((BUDGET_COLUMN, *OUTCOMES), 2))
    correlations = pearson_and_spearman(films, pairs)
    symmetric = derive(
        correlations,
        pair="explode(array_distinct(array(array(col_x, col_y), array(col_y, col_x))))",
    )
    stack_expr = stack_rows(
        [("'pearson'", "pearson_r"), ("'spearman'", "spearman_r")], "method, r"
    )
    unpivoted = symmetric.selectExpr("*", stack_expr)
    return project(
        unpivoted, "method", col_x="pair[0]", col_y="pair[1]", n="n", r="bround(r, 3)"
    )


def run_budget_study(warehouse: Snapshot, output: Store) -> DataFrame:
    figures = BudgetFigures.read(warehouse)
    tests = derive(
        budget_tests(budget_moments(figures.rows)),
        run_source=literal(figures.run_source),
    )
    output.publish(
        {
            "budget_tests": tests,
            "budget_matrices": lambda: budget_matrices(figures.rows),
        }
    )
    return output.read("budget_tests").drop("run_source")


def budget_study(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Test whether budget correlates with theatre count, opening revenue and run length.

    Writes ``budget_tests``, which also records the run length source, and ``budget_matrices``.
    """
    return run_budget_study(Store(spark, warehouse), Store(spark, output))


def budget_study_matrices(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute Pearson and Spearman matrices for budget, theatre count, opening revenue and run length."""
    return budget_matrices(BudgetFigures.read(Store(spark, warehouse)).rows)


def budget_tests_by_genre(spark: SparkSession, staging: str) -> DataFrame:
    """Correlate budget with the three outcomes by genre, using deduplicated sales reports from staging."""
    outcome_parsers = {
        "theatre_count": whole_count,
        "opening_weekend": money,
        RUN_LENGTH_COLUMN: money,
    }
    reports = (
        Store(spark, staging)
        .read(SALES_FEED.table)
        .select(*SALES_FEED.columns)
        .distinct()
    )
    parsed = reports.select(
        F.when(~matches("genre", "(?i) *+(?:NULL)? *+"), F.trim("genre"))
        .otherwise("unknown")
        .alias("genre"),
        *(
            parse(name).alias(name)
            for name, parse in {BUDGET_COLUMN: money, **outcome_parsers}.items()
        ),
    )
    correlations = pearson_and_spearman(
        materialize(parsed),
        [(BUDGET_COLUMN, outcome) for outcome in outcome_parsers],
        by=["genre"],
    )
    return correlations.selectExpr(
        "genre", "col_y AS variable", "n", "pearson_r", "spearman_r"
    )
