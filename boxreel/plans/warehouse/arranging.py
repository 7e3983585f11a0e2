"""Partition a warehouse for loads or bucket it for analysis, without changing its rows or any query result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxreel.plans.housekeeping import list_outputs
from boxreel.plans.studies.scores import CRITIC_WINDOW, USER_WINDOW, ScoreWindow
from boxreel.runtime import run_in_parallel, get_shuffle_partitions
from boxreel.schemas import DISTRIBUTION, LAYOUTS, MOVIE, PERFORMANCE, WAREHOUSE_NAMES
from boxreel.sources.buckets import write_bucketed
from boxreel.sources.store import Transaction, Store


def partition_warehouse(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Apply the load layout to externally written tables: reviews partitioned by month, files by film id range.

    Later loads and corrections then read and rewrite only the affected files. Pass the warehouse as
    ``output`` to do this in place. Returns the directories of each table.
    """
    source = Store(spark, warehouse)
    target = Store(spark, output)
    with target.new_version() as draft:
        draft.share(source, WAREHOUSE_NAMES)
        run_in_parallel(
            spark,
            [
                partial(LAYOUTS[name].rearrange, draft, name)
                for name in filter(draft.has, LAYOUTS)
            ],
        )
    return list_outputs(spark, target.path)


def _write_bucketed_table(
    draft: Transaction, name: str, rows: DataFrame, count: int
) -> None:
    folder = draft.new_folder(name)
    write_bucketed(rows.repartition(count, "movie_id"), folder, "movie_id", count)
    draft.rearrange(name, [folder], rows.schema, draft.layout(name))
    draft.facts(name)["buckets"] = ["movie_id", count]


def _write_bucketed_daily_sums(
    draft: Transaction, side: ScoreWindow, count: int
) -> None:
    _write_bucketed_table(
        draft, side.day_table, side.day_sums(draft.read(side.table)), count
    )
    draft.facts(side.day_table)["sums_up"] = draft.fingerprint([side.table])


def bucket_warehouse(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket films, box-office figures and daily score sums by ``movie_id`` so studies join them without a shuffle.

    The reviews themselves are not bucketed because of skew: one film may have a third of them, whereas its daily
    sums have at most one row per day. A table modified afterwards is read as unbucketed until this is rerun.
    Pass the warehouse as ``output`` to do this in place. Returns the directories of each table.
    """
    source = Store(spark, warehouse)
    target = Store(spark, output)
    num_buckets = buckets or get_shuffle_partitions(spark)
    with target.new_version() as draft:
        draft.share(source, WAREHOUSE_NAMES)
        film_tables = draft.read_by_name(
            table.name for table in (MOVIE, PERFORMANCE, DISTRIBUTION)
        )
        steps = [
            partial(_write_bucketed_table, draft, name, rows, num_buckets)
            for name, rows in film_tables.items()
        ]
        run_in_parallel(
            spark,
            steps
            + [
                partial(_write_bucketed_daily_sums, draft, window, num_buckets)
                for window in (CRITIC_WINDOW, USER_WINDOW)
            ],
        )
    return list_outputs(spark, target.path)
