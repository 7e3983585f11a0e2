"""Read and write CSV files losslessly and in parallel.

Spark's CSV reader cannot split a file with multiline quoted fields, and it pads or truncates records
with the wrong field count. This module reads small files whole, without a shuffle. Large files are
read in line-aligned chunks in two passes: one to find the chunk boundaries inside quotes, and one
to extract the records. Only fragments of records that span chunk boundaries are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxreel.functions.csv import NULL_TOKEN, Dialect, find_records, split_fields
from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.text import matches
from boxreel.runtime import materialize
from boxreel.sources.inventory import Files

WHOLE_FILE_BYTES = 8 << 20
# An unclosed quote consumes the rest of its file. Above this size, that text is quarantined as multiple rows.
LONGEST_UNCLOSED_BYTES = 512 << 20


def _parse_fields(records: DataFrame, dialect: Dialect) -> DataFrame:
    """Drop header rows and parse complete records into ``fields``."""
    data_df = records.where("NOT is_first") if dialect.header else records
    fields = F.when(data_df.is_whole, split_fields(data_df.record, dialect))
    return data_df.select("file_name", "record", fields.alias("fields"), "position")


def split_records(texts: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse whole files, given as (file_name, text), into (file_name, record, fields, position) rows.

    Empty lines and the header are skipped. ``fields`` is null for a record with an unclosed quote.
    ``position`` is the sort key within a file. Nothing is trimmed, not even a byte-order mark.
    """
    records = texts.select(
        "file_name", F.posexplode(find_records("text", dialect)).alias("i", "record")
    )
    position = "struct(struct(0L AS block, 0L AS line) AS place, i)"
    return _parse_fields(
        derive(records, is_first="i = 0", is_whole="true", position=position), dialect
    )


def _compute_quote_states(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Compute quote-state flags for each chunk and drop its content.

    ``opens`` means the chunk ends inside quotes if it starts outside them. If it starts inside quotes,
    ``stays_open`` means it also ends inside them, and ``runs_on`` means the current record spans the whole chunk.
    """
    text = F.col("content").cast("string")
    quote_prefixed_text = F.concat(F.lit('"'), text)
    flags = {
        "opens": ~matches(text, dialect.balanced),
        "stays_open": ~matches(quote_prefixed_text, dialect.balanced),
        "runs_on": matches(F.concat(quote_prefixed_text, F.lit("\n")), dialect.record),
        "has_record": ~matches(text, r"(?:\r?\n)*+"),
        "bytes": F.length("content"),
    }
    return chunks.withColumns(flags).drop("content")


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Flag the chunk with each file's first record, and identify and number the records that span chunks.

    A chunk either preserves its initial quote state, toggles it, or resets it to a fixed value.
    Window functions can therefore derive the state at each boundary from one summary row per chunk.
    """
    partition_by = "PARTITION BY path, file_name"
    running_window = f"OVER ({partition_by} ORDER BY place)"
    steps = [
        {"resets": f"count_if(opens = stays_open) {running_window}"},
        {
            "ends_open": f"count_if(opens) OVER ({partition_by}, resets ORDER BY place) % 2 = 1"
        },
        {"starts_open": f"lag(ends_open, 1, false) {running_window}"},
        {"tail_no": f"count_if(NOT (starts_open AND runs_on)) {running_window}"},
        {
            "tail_bytes": f"sum(IF(starts_open AND runs_on, bytes, 0)) OVER ({partition_by}, tail_no)"
        },
        {"closes": f"tail_no < max(tail_no) OVER ({partition_by})"},
        {
            "tail": f"struct(tail_no AS number, closes OR tail_bytes <= {LONGEST_UNCLOSED_BYTES} AS is_joined)"
        },
        {
            "head": f"lag(tail) {running_window}",
            "starts_file": f"has_record AND count_if(has_record) {running_window} = 1",
        },
    ]
    for exprs in steps:
        chunks = derive(chunks, **exprs)
    flags = ["starts_open", "ends_open", "starts_file"]
    return chunks.select("path", "file_name", "length", "place", "head", "tail", *flags)


def _split_chunk_records(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Split chunks into records. For a fragment of a record that spans chunks, ``part_of`` identifies that record."""
    text = F.expr("""concat(IF(starts_open, '"', ''), string(content))""")
    matches_df = chunks.withColumn("found", find_records(text, dialect))
    return derive(
        derive(matches_df, last="size(found) - 1").selectExpr(
            "*", "posexplode(found) AS (i, match)"
        ),
        record="IF(starts_open AND i = 0, substring(match, 2), match)",
        part_of="CASE WHEN starts_open AND i = 0 THEN head WHEN ends_open AND i = last THEN tail END",
        is_first="starts_file AND i = 0",
        position="struct(place, i)",
    )


def _read_large_file_records(files: Files, dialect: Dialect) -> DataFrame:
    chunks, reread_chunks = files.chunks()
    boundaries = materialize(
        _resolve_chunk_boundaries(_compute_quote_states(chunks, dialect))
    )
    complete_df = _split_chunk_records(reread_chunks(boundaries), dialect).where(
        "part_of IS NULL"
    )
    fragments_df = _split_chunk_records(
        reread_chunks(boundaries.where("starts_open OR ends_open")), dialect
    ).where("part_of IS NOT NULL")
    reassembled_df = aggregate(
        derive(
            fragments_df,
            is_whole="part_of.is_joined",
            kept_apart="IF(is_whole, NULL, place)",
        ),
        ["path", "file_name", "part_of", "is_whole", "kept_apart"],
        record="array_join(sort_array(collect_list(struct(place, record))).record, '')",
        is_first="bool_or(is_first)",
        position="min(position)",
    )
    columns = ["file_name", "record", "is_first", "is_whole", "position"]
    return _parse_fields(
        derive(complete_df, is_whole="true")
        .select(columns)
        .union(reassembled_df.select(columns)),
        dialect,
    )


def read_records(files: Files, dialect: Dialect) -> DataFrame:
    """Read files of any size into the same schema as ``split_records``. Requires a ``file_name`` column.

    A record with balanced quotes is returned intact regardless of length; the job fails if it is too
    large for Spark. An unclosed quote consumes the rest of its file. If that text is very long, it is
    returned as multiple rows with null ``fields``.
    """
    small_files_df = files.where(f"length <= {WHOLE_FILE_BYTES}").whole()
    records = split_records(
        project(small_files_df, "file_name", text="string(content)"), dialect
    )
    if files.largest <= WHOLE_FILE_BYTES:
        return records
    return records.union(
        _read_large_file_records(files.where(f"length > {WHOLE_FILE_BYTES}"), dialect)
    )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files with headers, quotes escaped by doubling, ``NULL`` for nulls and whitespace preserved."""
    rows.write.csv(
        folder,
        header=True,
        escape='"',
        nullValue=NULL_TOKEN,
        emptyValue='""',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
