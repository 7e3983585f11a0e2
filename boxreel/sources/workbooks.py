"""Read the first sheet of multiple ``.xlsx`` workbooks into one DataFrame of text rows.

A workbook is a zip of XML parts and is not splittable, so files are the unit of parallelism;
the format limits a sheet to 1,048,576 rows. Only the decoding runs in Python.
"""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame

from boxreel.sources.inventory import Files

# IDs of the built-in OOXML number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}
# Files are decoded from memory, so even an OSError can only mean a corrupt file.
_CORRUPT_FILE_ERRORS = (
    *(
        zipfile.BadZipFile,
        zlib.error,
        lzma.LZMAError,
        struct.error,
        ElementTree.ParseError,
    ),
    *(OSError, EOFError, LookupError, ValueError, OverflowError, RuntimeError),
)
_BATCH_BYTES = 4 << 20
_ROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, skipping phonetic hints and unescaping control characters."""
    nodes = item.findall("{*}t") + item.findall("{*}r/{*}t")
    text = "".join(node.text or "" for node in nodes)
    return re.sub(
        "_x(00[01][0-9A-F]|005F)_", lambda match: chr(int(match[1], 16)), text
    )


def _find_date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = set(
            re.sub(
                r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.attrib["formatCode"]
            ).lower()
        )
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            tokens & {"d", "y"}
        ) or tokens & {"h", "m", "s"} == {"m"}
    cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(i)
        for i, style in enumerate(cell_formats)
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _serial_to_iso_date(serial: str, uses_1904_epoch: bool) -> str:
    days = float(serial) // 1
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        date(1904, 1, 1)
        if uses_1904_epoch
        else date(1899, 12, 30 if days >= 60 else 31)
    )
    return (
        (epoch + timedelta(days)).isoformat()
        if 0 <= days <= (date.max - epoch).days
        else serial
    )


def _parse_column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not re.fullmatch("[A-Z]{0,3}", letters):
        raise ValueError(f"'{address}' is no cell address")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**position
        for position, letter in enumerate(reversed(letters))
    )


def _read_first_sheet(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    part_paths = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        part_paths[rel.attrib["Id"]] = part_paths[
            posixpath.basename(rel.attrib["Type"])
        ] = path

    def read_optional_part(part_type: str) -> Element:
        return (
            ElementTree.fromstring(archive.read(part_paths[part_type]))
            if part_type in part_paths
            else Element(part_type)
        )

    shared_strings = [
        _extract_text(item)
        for item in read_optional_part("sharedStrings").iterfind("{*}si")
    ]
    date_styles = _find_date_styles(read_optional_part("styles"))
    uses_1904_epoch = any(
        setting.get("date1904") in ("1", "true")
        for setting in workbook.iterfind("{*}workbookPr")
    )

    def parse_cell(cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.iterfind("{*}is")))
        if value and cell_type == "s":
            return shared_strings[int(value)]
        return (
            _serial_to_iso_date(value, uses_1904_epoch)
            if value and cell_type == "n" and cell.get("s", "0") in date_styles
            else value
        )

    (rel,) = (
        rel
        for name, rel in workbook.findall("{*}sheets/{*}sheet")[0].items()
        if name.endswith("}id")
    )
    row_no = 0
    for _, row in ElementTree.iterparse(archive.open(part_paths[rel])):
        if row.tag.endswith("}row"):
            row_no, col_no, cells = int(row.get("r", row_no + 1)), 0, {}
            for cell in row.iterfind("{*}c"):
                col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
                if text := parse_cell(cell):
                    cells[col_no] = text
            if cells:
                yield row_no, [cells.get(number) for number in range(1, max(cells) + 1)]
            row.clear()


def _iter_row_batches(name: str, content: bytes) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for row_no, cells in _read_first_sheet(content):
        rows.append({"file_name": name, "row_no": row_no, "cells": cells})
        estimated_bytes += (
            len(name) + 8 * len(cells) + sum(map(len, filter(None, cells)))
        )
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)
            rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)


def _decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode workbooks, buffering each sheet (compressed to roughly its file size) until it has fully parsed."""
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for file in (file for batch in batches for file in batch.to_pylist()):
        name = file["file_name"]
        buffer = pa.BufferOutputStream()
        try:
            with pa.ipc.new_stream(
                buffer, _ROW_SCHEMA, options=write_options
            ) as writer:
                for row_batch in _iter_row_batches(name, file["content"]):
                    writer.write(row_batch)
        except _CORRUPT_FILE_ERRORS as error:
            yield pa.RecordBatch.from_pylist(
                [{"file_name": name, "error": repr(error)}], _ROW_SCHEMA
            )
        else:
            yield from pa.ipc.open_stream(
                buffer.getvalue(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def read_sheet_rows(files: Files | DataFrame) -> DataFrame:
    """Read non-empty sheet rows from ``Files`` with a ``file_name``, or a DataFrame of ``file_name`` and ``content``.

    ``cells`` holds each column's text, or null for empty cells; dates are formatted as ``yyyy-MM-dd``.
    An unreadable file produces a single row with only ``file_name`` and ``error`` set.
    """
    schema = "file_name string, row_no int, cells array<string>, error string"
    if isinstance(files, Files):
        return files.decoded(_decode_workbooks, schema)
    return files.select("file_name", "content").mapInArrow(_decode_workbooks, schema)
