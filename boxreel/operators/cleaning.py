"""Normalise headers, clean cell text and drop empty rows and columns, for tables and batches of sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import literal, quoted
from boxreel.functions.text import clean_cell, drop_dot_runs, header_to_name
from boxreel.operators.joins import join_skewed
from boxreel.runtime import materialize_and_measure, create_small_table

TITLE_COLUMN = "title"


def clean_table(df: DataFrame) -> DataFrame:
    """Drop all-null rows, then clean every string column and remove runs of dots from ``title``."""
    cleaned = {
        name: clean_cell(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    if TITLE_COLUMN in cleaned:
        cleaned[TITLE_COLUMN] = drop_dot_runs(cleaned[TITLE_COLUMN])
    return df.dropna(how="all").withColumns(cleaned)


def _with_column_names(columns: DataFrame) -> DataFrame:
    """Add ``column_name`` to rows of (file_name, i, header).

    Columns without a header are named by position, and duplicate names get a numeric suffix.
    """
    named = columns.withColumn(
        "name", F.coalesce(header_to_name("header"), F.expr("concat('unnamed_', i)"))
    )
    numbered = derive(
        named, repeat="row_number() OVER (PARTITION BY file_name, name ORDER BY i)"
    )
    return derive(
        numbered, column_name="IF(repeat = 1, name, concat(name, '_', repeat))"
    )


def replace_null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace strings that match any of ``tokens`` (case-insensitive) with null."""
    string_cols = {
        name: F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    upper_tokens = [token.upper() for token in tokens]
    return df.withColumns(
        {
            name: F.when(~F.upper(col).isin(upper_tokens), col)
            for name, col in string_cols.items()
        }
    )


def normalise_table(df: DataFrame, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Normalise headers, clean cells, replace ``null_tokens`` with null, then drop empty rows and columns."""
    raw_headers = [("", i, header or None) for i, header in enumerate(df.columns)]
    headers = _with_column_names(
        create_small_table(
            df.sparkSession, raw_headers, "file_name string, i int, header string"
        )
    )
    renamed = df.toDF(
        *(name for _, name in sorted(headers.select("i", "column_name").collect()))
    )
    count_exprs = {
        f"filled_{i}": f"count({quoted(name)})"
        for i, name in enumerate(renamed.columns)
    }
    cleaned, counts = materialize_and_measure(
        replace_null_tokens(clean_table(renamed), null_tokens), **count_exprs
    )
    non_empty = [
        quoted(name)
        for name, metric in zip(renamed.columns, count_exprs)
        if counts[metric]
    ]
    return cleaned.where(
        " OR ".join(f"{name} IS NOT NULL" for name in non_empty) or "false"
    ).select(non_empty)


def _explode_cells(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.selectExpr(
        "file_name", "row_no", "posexplode(cells) AS (i, value)"
    )


def get_non_empty_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return the non-empty cells of the ``read_sheet_rows`` output as (file_name, row_no, col_no, value)."""
    non_empty = _explode_cells(sheet_rows).where("value IS NOT NULL")
    return non_empty.selectExpr("file_name", "row_no", "i + 1 AS col_no", "value")


def get_sheet_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per sheet column with its header, its normalised name and whether it contains data."""
    columns = aggregate(
        _explode_cells(sheet_rows),
        ["file_name", "i"],
        header="max(IF(row_no = 1, value, NULL))",
        filled_cells="count_if(row_no > 1 AND value IS NOT NULL)",
    )
    return _with_column_names(columns).selectExpr(
        "file_name",
        "i + 1 AS col_no",
        "header",
        "column_name",
        "filled_cells",
        "filled_cells > 0 AS kept",
    )


def get_sheet_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's non-empty columns, in order, as ``layout``. The file format allows at most 16,384."""
    layout_expr = (
        "sort_array(collect_list(IF(kept, struct(col_no, column_name), NULL)))"
    )
    return aggregate(get_sheet_columns(sheet_rows), ["file_name"], layout=layout_expr)


def clean_sheets(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each sheet's data rows as (file_name, row_no, names, values), excluding empty columns.

    Sheets differ in layout, so each row includes its sheet's column ``names`` alongside its cleaned ``values``.
    """

    def get_cleaned_value(column: Column) -> Column:
        text = clean_cell(F.try_element_at("cells", column["col_no"]))
        return F.when(
            column["column_name"] == TITLE_COLUMN, drop_dot_runs(text)
        ).otherwise(text)

    data_rows = sheet_rows.where("row_no > 1").select("file_name", "row_no", "cells")
    return join_skewed(data_rows, layouts, ["file_name"]).select(
        "file_name",
        "row_no",
        F.expr("layout.column_name AS names"),
        F.transform("layout", get_cleaned_value).alias("values"),
    )


def extract_named_columns(cleaned_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract one column per name from the ``clean_sheets`` output, with null where a sheet lacks that column."""
    column_exprs = {
        name: f"get(values, int(array_position(names, {literal(name)})) - 1)"
        for name in names
    }
    return project(cleaned_df, "file_name", "row_no", **column_exprs)
