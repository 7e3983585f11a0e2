"""End-to-end pipelines that load delivered files into the warehouse and run a study.

Each stage publishes its tables atomically and overwrites its previous output, so an interrupted
run can be retried with the same arguments.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxreel.functions.dates import day_first, parse_month_day
from boxreel.functions.frames import project, union_all, union_labelled
from boxreel.functions.text import critic_name
from boxreel.operators.cleaning import (
    clean_sheets,
    extract_named_columns,
    get_sheet_layouts,
)
from boxreel.plans.ingest.staging import stage_exports
from boxreel.plans.ingest.workbooks import (
    SHEET_COLUMNS,
    decode_workbooks,
    write_file_reports,
    list_workbook_files,
)
from boxreel.plans.studies.budget import (
    BudgetFigures,
    budget_moments,
    budget_tests,
    run_budget_study,
)
from boxreel.plans.studies.critic import build_critic_models, run_critic_study
from boxreel.plans.studies.release import release_study, run_release_study
from boxreel.plans.studies.release_data import (
    build_release_dataset,
    build_release_models,
)
from boxreel.plans.warehouse.arranging import bucket_warehouse
from boxreel.plans.warehouse.children import (
    DISTRIBUTION_LOAD,
    EXPERT_REVIEW_LOAD,
    PERFORMANCE_LOAD,
)
from boxreel.plans.warehouse.load import create_tables, load_delivery, open_warehouse
from boxreel.plans.warehouse.natural_keys import (
    load_natural_key_warehouse,
    migrate_natural_key_warehouse,
)
from boxreel.runtime import run_in_parallel, new_scratch_path
from boxreel.schemas import CRITIC_FEED, FEEDS, SALES_FEED, WAREHOUSE_TABLES, Feed
from boxreel.sources.files import FileBatch
from boxreel.sources.inventory import Files
from boxreel.sources.store import Transaction, Store

_STAGING_DATE_FORMAT = "dd/MM/yyyy"


def _create_stage_stores(
    spark: SparkSession, output: str | None, *names: str
) -> list[Store]:
    root = output or new_scratch_path(spark, "run")
    return [Store(spark, f"{root}/{name}") for name in names]


def _to_staging_sales(cleaned_df: DataFrame) -> DataFrame:
    """Convert cleaned box-office rows to the staging format. Release dates without a year use the report's year."""
    release_date = F.coalesce(
        day_first("release_date"), parse_month_day("release_date", "year")
    )
    return cleaned_df.withColumns(
        {
            "year1": F.col("year"),
            "date_normalized": F.date_format(release_date, _STAGING_DATE_FORMAT),
        }
    )


def _to_staging_critic_reviews(cleaned_df: DataFrame) -> DataFrame:
    """Convert cleaned critic reviews to the staging format, normalising critic names and dates."""
    review_date = F.date_format(day_first("datep"), _STAGING_DATE_FORMAT)
    return cleaned_df.withColumns(
        {"reviewer_normalized": critic_name("reviewer"), "date_normalized": review_date}
    )


def _stage_workbooks(draft: Transaction, files: FileBatch, feed: Feed) -> DataFrame:
    """Write one feed's staging table and return its source sheet rows."""
    sheet_rows = decode_workbooks(files, feed.name)
    cleaned_df = extract_named_columns(
        clean_sheets(sheet_rows, get_sheet_layouts(sheet_rows)),
        SHEET_COLUMNS[feed.name],
    )
    staged_df = (
        _to_staging_sales(cleaned_df)
        if feed is SALES_FEED
        else _to_staging_critic_reviews(cleaned_df)
    )
    draft.write(feed.table, staged_df.select(*feed.columns, "file_name"))
    return sheet_rows


def workbooks_to_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Clean, normalise, stage and load the box-office and critic workbooks, and return a change summary.

    Workbooks contain no film listings, so rows are matched to existing films. If ``warehouse`` is
    omitted, this is a dry run on a branch of the warehouse tables in ``source``.
    """
    files = list_workbook_files(spark, source, *SHEET_COLUMNS)
    staging_store = Store(spark, staging)
    with staging_store.new_version() as draft:
        tasks = [
            partial(_stage_workbooks, draft, files, feed)
            for feed in (SALES_FEED, CRITIC_FEED)
        ]
        write_file_reports(
            draft, files, union_all(run_in_parallel(spark, tasks)), *SHEET_COLUMNS
        )
    loads = (PERFORMANCE_LOAD, DISTRIBUTION_LOAD, EXPERT_REVIEW_LOAD)
    return load_delivery(
        staging_store,
        open_warehouse(Store(spark, source), warehouse),
        loads,
        with_listings=False,
    )


def budget_study_from_staging(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Load a delivery's films and box-office figures into an empty warehouse and run the budget study.

    Writes the folders ``warehouse`` and ``study`` under ``output``.
    """
    warehouse, study = _create_stage_stores(spark, output, "warehouse", "study")
    load_delivery(
        Store(spark, staging),
        warehouse,
        (PERFORMANCE_LOAD, DISTRIBUTION_LOAD),
        from_empty=True,
    )
    return run_budget_study(warehouse, study)


def release_study_from_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage a folder of CSV exports, load them into an empty warehouse and run the release study.

    Writes the folders ``staging``, ``warehouse`` and ``study`` under ``output``. An interrupted run
    resumes after its last completed stage, unless the exports have changed.
    """
    staging, warehouse, study = _create_stage_stores(
        spark, output, "staging", "warehouse", "study"
    )
    run_key = [Files.under(spark, source).fingerprint(), study.version]
    if staging.notes.get("staged for") != run_key:
        with staging.new_version() as draft:
            stage_exports(draft, source)
            draft.notes["staged for"] = run_key
    load_delivery(staging, warehouse, from_empty=True)
    return run_release_study(build_release_dataset(warehouse), study)


def release_study_natural_keys(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Run the release study on a natural-key warehouse built from a delivery.

    That schema has no theatrical run length, so opening revenue per theatre is used instead. Writes
    the folders ``natural``, ``warehouse`` and ``study`` under ``output``.
    """
    natural_key_store, warehouse, study = _create_stage_stores(
        spark, output, "natural", "warehouse", "study"
    )
    load_natural_key_warehouse(spark, staging, natural_key_store.path)
    migrate_natural_key_warehouse(spark, natural_key_store.path, warehouse.path)
    return release_study(spark, warehouse.path, study.path)


def release_study_bucketed(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Bucket a warehouse by film and run the release study on it, building the dataset without a shuffle.

    Writes the folders ``warehouse`` and ``study`` under ``output``. Other studies can reuse the bucketed warehouse.
    """
    bucketed_store, study = _create_stage_stores(spark, output, "warehouse", "study")
    bucket_warehouse(spark, warehouse, bucketed_store.path)
    return release_study(spark, bucketed_store.path, study.path)


def _get_main_results(
    budget: DataFrame, critic: DataFrame, release: DataFrame, suffix: str
) -> DataFrame:
    """Return each study's main test result per outcome, appending ``suffix`` to the metric column names."""

    def select_metrics(
        findings: DataFrame, outcome_col: str, r_col: str, p_col: str
    ) -> DataFrame:
        return project(
            findings,
            outcome=outcome_col,
            **{f"n_{suffix}": "n", f"r_{suffix}": r_col, f"p_{suffix}": p_col},
        )

    partial_tests = {"critic": critic, "release": release}
    studies = {
        name: select_metrics(findings, "outcome", "partial_r", "partial_p")
        for name, findings in partial_tests.items()
    }
    return union_labelled(
        "study", {"budget": select_metrics(budget, "variable", "r", "p"), **studies}
    )


def _get_baseline_results(warehouse: Store) -> DataFrame:
    baseline_store = warehouse.branch(table.name for table in WAREHOUSE_TABLES)
    with baseline_store.new_version() as draft:
        create_tables(draft)
    tasks = [
        lambda: budget_tests(budget_moments(BudgetFigures.read(baseline_store).rows)),
        lambda: build_critic_models(baseline_store).findings(),
        lambda: build_release_models(baseline_store).findings(),
    ]
    return _get_main_results(*run_in_parallel(baseline_store.spark, tasks), "before")


def compare_studies_after_delivery(
    spark: SparkSession,
    staging: str,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load a delivery, run all three studies, and compare their findings before and after the load.

    Writes the folders ``budget``, ``critic``, ``release`` and ``comparison`` under ``output``. Baseline
    findings are published first, so they are still available to a retry after the load. If ``warehouse``
    is omitted, this is a dry run on the warehouse tables in the staging folder.
    """
    staging_store = Store(spark, staging)
    target = open_warehouse(staging_store, warehouse)
    budget, critic, release, comparison = _create_stage_stores(
        spark, output, "budget", "critic", "release", "comparison"
    )
    run_key = [warehouse, staging_store.fingerprint(feed.table for feed in FEEDS)]
    is_loaded = target.notes.get("loaded", [])[:2] == [target.version, run_key[1]]
    if not (
        is_loaded
        and comparison.notes.get("taken before") == [*run_key, target.version - 1]
    ):
        with comparison.new_version() as draft:
            draft.write("findings_before", _get_baseline_results(target))
            draft.notes["taken before"] = [*run_key, target.version]
    load_delivery(staging_store, target)
    tasks = [
        lambda: run_budget_study(target, budget),
        lambda: run_critic_study(target, critic),
        lambda: run_release_study(build_release_dataset(target), release),
    ]
    findings_after = _get_main_results(*run_in_parallel(spark, tasks), "after")
    finding_changes = comparison.read("findings_before").join(
        findings_after, ["study", "outcome"]
    )
    return comparison.publish({"finding_changes": finding_changes}).read(
        "finding_changes"
    )
