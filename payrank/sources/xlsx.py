"""Executor-side XLSX parser that extracts the cells of a workbook's first sheet.

This module only extracts raw values. File validation and type casting are done in Spark, in `workbooks`.
"""

import gc
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from string import digits
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sheet rows populate `cells` and `numbers`, a bitmask of the cells stored as numbers.
# Each file slice also emits one report row, with a null `sheet_row`.
UNPACKED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "numbers": pa.int64(),
        "headers": pa.list_(
            pa.struct({"raw_header": pa.string(), "column_name": pa.string()})
        ),
        "data_rows": pa.int64(),
        "error": pa.string(),
    }
)

_CHUNK_BYTES = 256 * 1024
_TAIL_BYTES = 8 * 1024
_BATCH_ROWS = 4096
_MAX_ROW_NUMBER = 2**31 - 1
_THROUGH_LAST_ROW = re.compile(rb".*</(?:\w+:)?row>", re.DOTALL)
_ROW_START = re.compile(rb"""<(?:\w+:)?row(?=[\s/>])(?:[^>]*?\sr=["']([0-9]+))?""")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def normalize_header(header: str) -> str:
    """Lowercase and strip a header, replacing the remaining spaces with underscores."""
    return header.lower().strip().replace(" ", "_")


def unpack(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse (file_id, payload, slice_no, slices) into UNPACKED_SCHEMA rows with the cells of `columns`.

    If `columns` is empty, only report rows are emitted. Rows are streamed as they are read, so a
    corrupt slice yields the rows before the corruption, followed by an error row.
    """
    file_slices = (
        [field.as_py() for field in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )
    places = {}
    records = (
        record
        for file_slice in file_slices
        for record in _read_records_until_error(columns, places, *file_slice)
    )
    while True:
        with _pause_gc():
            batch_records = list(islice(records, _BATCH_ROWS))
        if not batch_records:
            return
        yield pa.RecordBatch.from_pylist(batch_records, UNPACKED_SCHEMA)


@contextmanager
def _pause_gc() -> Iterator[None]:
    """Pause cyclic garbage collection, which short-lived cell objects would trigger every few dozen rows."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _read_records_until_error(
    columns: Sequence[str], places: dict[str, int], file_id: int, *source
) -> Iterator[dict]:
    try:
        yield from _read_records(columns, places, file_id, *source)
    except _CORRUPT_FILE_ERRORS as error:
        yield {"file_id": file_id, "error": repr(error)}


def _read_records(
    columns: Sequence[str],
    places: dict[str, int],
    file_id: int,
    payload: bytes,
    slice_no: int,
    slices: int,
) -> Iterator[dict]:
    headers = []
    output_indexes = {}
    data_row_count = 0
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        if {entry.compress_type for entry in archive.infolist()} - {
            zipfile.ZIP_STORED,
            zipfile.ZIP_DEFLATED,
        }:
            raise zipfile.BadZipFile(
                "a member is compressed in a way that XLSX does not allow"
            )
        if slice_no == 0 and (member := archive.testzip()):
            raise zipfile.BadZipFile(f"{member} is corrupt")
        sheet_path, shared_strings = _find_first_sheet(archive)
        for row_number, row in _rows(archive.open(sheet_path), slice_no, slices):
            if abs(row_number) > _MAX_ROW_NUMBER:
                raise OverflowError(f"there can be no row {row_number}")
            cells = _iter_cells(row, shared_strings, places)
            if row_number == 1:
                header_cells = [
                    (column_number, raw, normalize_header(raw))
                    for column_number, raw, _ in cells
                    if raw
                ]
                headers = [
                    {"raw_header": raw, "column_name": name}
                    for _, raw, name in header_cells
                ]
                output_indexes = {
                    column_number: columns.index(name)
                    for column_number, _, name in header_cells
                    if name in columns
                }
            elif first_cell := next(cells, None):
                data_row_count += 1
                if output_indexes:
                    values, numeric_mask = [None] * len(columns), 0
                    for column_number, text, is_number in (first_cell, *cells):
                        if (index := output_indexes.get(column_number)) is not None:
                            values[index] = text
                            numeric_mask |= is_number << index
                    yield {
                        "file_id": file_id,
                        "sheet_row": row_number,
                        "cells": values,
                        "numbers": numeric_mask,
                    }
    yield {"file_id": file_id, "headers": headers, "data_rows": data_row_count}


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths of a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target_path = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target_path
    return relationships


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet and the workbook's shared strings."""
    workbook_path = _links(archive, "")["officeDocument"]
    relationships = _links(archive, workbook_path)
    sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = {key.rpartition("}")[2]: value for key, value in sheet.items()}["id"]
    return relationships[rel_id], (
        list(_read_shared_strings(archive.open(relationships["sharedStrings"])))
        if "sharedStrings" in relationships
        else []
    )


def _read_shared_strings(stream: IO[bytes]) -> Iterator[str]:
    for _, element in ElementTree.iterparse(stream):
        if element.tag.endswith("}si"):
            yield _extract_text(element)
            element.clear()


def _rows(
    stream: IO[bytes], slice_no: int, slices: int
) -> Iterator[tuple[int, ElementTree.Element]]:
    """Yield (row number, element) for the header row and all rows in the chunks assigned to this slice.

    Decompression is cheap compared to parsing, so each slice decompresses the whole sheet but skips
    other slices' chunks. Chunks end on row boundaries, so the remaining XML is still well-formed.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    row_number = 0
    for index, (chunk, has_only_rows) in enumerate(_iter_chunks(stream)):
        is_assigned = (index % slices if has_only_rows else 0) == slice_no
        if has_only_rows and not is_assigned:
            row_number = _last_row_number(chunk, row_number)
            continue
        parser.feed(chunk)
        parser.flush()
        for sheet_data in document.iterfind("*/{*}sheetData"):
            for row in sheet_data:
                row_number = int(row.get("r") or row_number + 1)
                if is_assigned or row_number == 1:
                    yield row_number, row
            sheet_data.clear()
    parser.close()


def _last_row_number(chunk: bytes, row_number: int) -> int:
    """Return the chunk's last row number, counting from the last explicit one (almost always near the end)."""
    tail_matches = _ROW_START.findall(chunk[-_TAIL_BYTES:])
    for explicit_number in (
        tail_matches if any(tail_matches) else _ROW_START.findall(chunk)
    ):
        row_number = int(explicit_number or row_number + 1)
    return row_number


def _iter_chunks(stream: IO[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Split the sheet XML on row boundaries, yielding each chunk and whether it contains only rows."""
    buffer, past_first_chunk = b"", False
    while data := stream.read(_CHUNK_BYTES):
        buffer += data
        chunk = match.group() if (match := _THROUGH_LAST_ROW.match(buffer)) else b""
        if chunk and not _ends_in_comment(chunk):
            yield chunk, past_first_chunk
            buffer = buffer[len(chunk) :]
            past_first_chunk = True
    yield buffer, False


def _ends_in_comment(chunk: bytes) -> bool:
    """Return whether the chunk ends inside a comment or CDATA section, where `</row>` is not a row boundary."""
    return b"!" in chunk and (
        chunk.rfind(b"<!--") > chunk.rfind(b"-->")
        or chunk.rfind(b"<![") > chunk.rfind(b"]]>")
    )


def _iter_cells(
    row: ElementTree.Element, shared_strings: list[str], places: dict[str, int]
) -> Iterator[tuple[int, str | None, bool]]:
    """Yield a row's non-empty cells as (column number, text, is_number). The text is None for error cells.

    `places` caches the mapping from column letters to column numbers.
    """
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    column_number = 0
    for cell in row:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        if not address:
            column_number += 1
        elif (column_number := places.get(letters := address.rstrip(digits))) is None:
            column_number = places[letters] = _column_number(letters)
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(inline_tag)))
        elif (text := cell.findtext(value_tag)) and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "b":
            text = "TRUE" if text == "1" else "FALSE"
        if text:
            yield column_number, None if cell_type == "e" else text, cell_type == "n"


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based column number, e.g. A to 1 and AA to 27."""
    number = 0
    for code in letters.encode():
        if code < 65:
            break
        number = number * 26 + code - 64
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic guides."""
    return "".join(
        (
            (child.text or "")
            if child.tag.endswith("}t")
            else _extract_text(child) if child.tag.endswith("}r") else ""
        )
        for child in item
    )
