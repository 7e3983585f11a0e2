"""Test helpers for building small tables and files and comparing results."""

import io
import math
import re
import zipfile
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from boxreel.schemas import FEEDS, WAREHOUSE_TABLES

# Disable automatic broadcast joins and partition coalescing to get the query plans used for large tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
STAGE_ATTEMPTS = 100
FEATURES = ["wc", "tone", "wps", "posemo", "filler"]
COLUMNS = {
    **{feed.table: dict.fromkeys(feed.columns, "string") for feed in FEEDS},
    **{table.name: table.columns for table in WAREHOUSE_TABLES},
    "expert_reviews_full": {
        **{
            "url": "string",
            "idvscore": "float",
            "reviewer": "string",
            "datep": "string",
            "rev": "string",
        },
        **dict.fromkeys(FEATURES, "float"),
    },
    "workbooks": {"file_name": "string", "feed": "string", "xlsx": "binary"},
    "csv_exports": {"file_name": "string", "feed": "string", "csv_text": "string"},
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "date": pa.date32(),
    "decimal(14,2)": pa.decimal128(14, 2),
}
CONVERTERS = {
    "date": lambda day: date.fromisoformat(str(day)),
    "decimal(14,2)": lambda amount: Decimal(str(amount)),
}


def arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing keys with null and coercing dates and decimals."""
    columns = COLUMNS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]

    def build_array(column: str, data_type: str) -> pa.Array:
        values = [record.get(column) for record in records]
        convert = CONVERTERS.get(data_type, lambda value: value)
        return pa.array(
            [None if value is None else convert(value) for value in values],
            ARROW_TYPES[data_type],
        )

    return pa.table(
        {
            column: build_array(column, data_type)
            for column, data_type in columns.items()
        }
    )


def write_tables(folder: Path, **tables: list) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_parts(folder: Path, num_parts: int, **tables: list) -> str:
    """Like ``write_tables``, but write each table as a directory of part files holding consecutive rows."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_parts):
            part_rows = rows[
                part * len(rows) // num_parts : (part + 1) * len(rows) // num_parts
            ]
            pq.write_table(
                arrow_table(name, part_rows),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_pandas(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def run_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None or value != value:
            return 0, value is not None
        return 1, repr(value) if isinstance(value, list) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_records(
    actual: list[dict], expected: list[dict], rel: float = 1e-7, tolerance: float = 1e-9
) -> None:
    """Assert that the records match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    if not expected:
        return
    float_columns = {
        name
        for record in actual + expected
        for name, value in record.items()
        if isinstance(value, float)
    }
    names = sorted(expected[0], key=lambda name: name in float_columns)
    sorted_tables = [
        sort_rows([record[name] for name in names] for record in records)
        for records in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        for name, a, b in zip(names, actual_row, expected_row):
            is_p_value = re.search(r"(^|_)p($|_)", name)
            if name in float_columns and a is not None and b is not None:
                is_close = math.isclose(
                    a, b, rel_tol=rel, abs_tol=0 if is_p_value else tolerance
                )
                assert is_close or (math.isnan(a) and math.isnan(b)), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (name, actual_row, expected_row)


def assert_result(df, expected: list[dict], **tolerances: float) -> None:
    """Assert that a DataFrame matches ``expected``, treating expected NaNs (pandas missing values) as nulls."""
    expected = [
        {name: None if value != value else value for name, value in record.items()}
        for record in expected
    ]
    if expected:
        assert df.columns == list(expected[0])
    assert_records(df.toArrow().to_pylist(), expected, **tolerances)


def assert_matches_sql(
    df, folder: str, sql: str, ignored_columns: tuple[str, ...] = ()
) -> None:
    actual = df.drop(*ignored_columns).toArrow()
    expected = run_duckdb(folder, sql)

    def get_column_types(table: pa.Table) -> dict:
        return {
            field.name: getattr(field.type, "value_type", field.type)
            for field in table.schema
        }

    assert get_column_types(actual) == get_column_types(expected)
    assert_records(actual.to_pylist(), expected.to_pylist())


@contextmanager
def configured(spark, options: dict[str, str]):
    original_options = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


def measure_counter_delta(spark, counter_name: str, action) -> int:
    """Run ``action`` and return the change in a local executor counter, such as ``bytesRead``."""
    executor = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    initial_count = executor.metricRegistry().counter(counter_name).getCount()
    action()
    return executor.metricRegistry().counter(counter_name).getCount() - initial_count


def sheet_xml(rows: list[list]) -> str:
    """Render rows as worksheet XML, writing strings inline and dates as serial numbers and omitting None cells."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">{"".join(render_cell(f"{chr(65 + i)}{row_number}", value) for i, value in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, start=1)
    )


def make_workbook(
    sheet: str | list[list], shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored second. Styles: 1 and 2 are dates, 3 a time, 4 a number."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    targets = [
        ("worksheet", "/xl/b.xml"),
        ("worksheet", "a.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "s.xml"),
    ]
    format_codes = {164: "d mmm yyyy", 165: "h:mm", 166: "[Red]0.0&quot; days&quot;"}
    formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{code}"/>'
        for format_id, code in format_codes.items()
    )
    styles = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, *format_codes)
    )
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{rels_namespace}/{kind}" Target="{target}"/>'
        for i, (kind, target) in enumerate(targets)
    )
    sheets = (
        '<sheets><sheet sheetId="2" r:id="r0"/><sheet sheetId="1" r:id="r1"/></sheets>'
    )
    first_sheet = sheet if isinstance(sheet, str) else sheet_xml(sheet)
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_namespace}">{settings}{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/a.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_xml([['second tab']])}</sheetData></worksheet>",
        "xl/b.xml": f"<worksheet {main_xmlns}><sheetData>{first_sheet}</sheetData></worksheet>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        "xl/s.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
