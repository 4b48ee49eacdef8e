"""Decode a column of XLSX files into sheet rows on the executors.

A workbook is a zip archive and is not splittable, so the file is the unit of work. Python only extracts the cell
values; all further interpretation is done in Spark.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline_outer,
    isnull,
    lit,
    rint,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamis.operators.columns import make_unique_names
from tamis.runtime import rebalance, register_pickle_by_value
from tamis.sources.cell_formats import (
    BOOLEAN,
    BUILT_IN_FORMATS,
    WorkbookFormats,
    TypedValue,
    format_kind,
    format_heading,
    interpret_number,
    get_value_kind,
    unescaped,
)
from tamis.sources.folders import FolderListing, read_file
from tamis.sources.plain_sheets import (
    MAX_COLUMNS,
    MAX_ROWS,
    ROWS_PER_CHUNK,
    parse_plain_rows,
)

register_pickle_by_value(__name__)

# The Python worker returns a sheet in chunks of rows, with one copy of the headings per chunk.
_ROWS = "array<struct<row_no bigint, texts array<string>, numbers array<double>>>"
_TYPED_ROWS = "array<struct<row_no bigint, texts array<string>, numbers array<double>, kinds array<tinyint>>>"
_STRETCH_FIELDS = "error string, sheet_name string, headings array<string>"
_XML_BLOCK_BYTES = 1 << 14
# Below this XML size, the setup overhead of the vectorized parser outweighs its speedup.
_LONG_SHEET_BYTES = 1 << 15
# Exceptions that the zip and XML readers raise on corrupt or non-XLSX content.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

Cells = dict[int, str | float]


class _Sheet(NamedTuple):
    """A sheet's location in the archive, with the shared strings and formats that its cells reference."""

    archive: zipfile.ZipFile
    part: str
    shared: Sequence[str]
    formats: WorkbookFormats | None


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements named ``tag``, in any namespace, from an archive member.

    Elements are detached from the partial tree after each block, because ``iterparse`` would emit an event for every
    nested element.
    """
    tag_suffix = "}" + tag
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while block := stream.read(_XML_BLOCK_BYTES):
            parser.feed(block)
            yield from _detach_complete_elements(document, tag_suffix, is_open=True)
    parser.close()
    yield from _detach_complete_elements(document, tag_suffix, is_open=False)


def _detach_complete_elements(
    parent: ElementTree.Element, ending: str, is_open: bool
) -> list[ElementTree.Element]:
    """Remove and return the fully parsed elements under ``parent`` whose tag ends with ``ending``.

    If ``parent`` is still open, only its last child can be incomplete, so only that child stays in the tree.
    """
    complete_slice = slice(-1 if is_open else None)
    matches = []
    for child in parent[complete_slice]:
        matches += (
            [child]
            if child.tag.endswith(ending)
            else _detach_complete_elements(child, ending, is_open=False)
        )
    del parent[complete_slice]
    if len(parent) and not parent[0].tag.endswith(ending):
        matches += _detach_complete_elements(parent[0], ending, is_open=True)
    return matches


def _string_item_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, including rich text runs and excluding phonetic guides."""
    namespace = item.tag[:-2]
    return unescaped(
        "".join(
            [
                run.findtext(namespace + "t", "")
                for run in (item, *item.findall(namespace + "r"))
            ]
        )
    )


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = 26 * index + ord(letter) - ord("A") + 1
    return index - 1


def _parse_row_cells(
    row: ElementTree.Element, shared: Sequence[str], formats: WorkbookFormats | None
) -> Cells:
    """Return a row's numbers and non-empty strings by column index. Formula cells return their cached result.

    With ``formats``, booleans, dates and times are returned as ``TypedValue``. Without it, booleans are dropped, and
    dates and times remain numbers.
    """
    namespace = row.tag.removesuffix("row")
    cells, index = {}, -1
    for cell in row.findall(namespace + "c"):
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        index = _column_index(address) if address else index + 1
        if cell_type == "inlineStr":
            value = "".join(map(_string_item_text, cell.findall(namespace + "is")))
        elif formats and raw_value and cell_type in ("n", "b", "d"):
            value = _parse_typed_value(
                raw_value, cell_type, formats.kinds.get(cell.get("s", "0")), formats
            )
        elif not raw_value or cell_type in ("b", "e"):
            continue
        else:
            value = (
                float(raw_value)
                if cell_type == "n"
                else shared[int(raw_value)] if cell_type == "s" else raw_value
            )
        if value != "":
            cells[index] = value
    return cells


def _parse_typed_value(
    raw_value: str, cell_type: str, style_kind: int | None, formats: WorkbookFormats
) -> float:
    if cell_type == "n":
        return interpret_number(float(raw_value), style_kind, formats.counts_from_1904)
    return (
        TypedValue.of(BOOLEAN, raw_value in ("1", "true"))
        if cell_type == "b"
        else TypedValue.from_iso(raw_value)
    )


def _iter_non_empty_rows(sheet: _Sheet) -> Iterator[tuple[int, Cells]]:
    row_number = 0
    for row in _iter_elements(sheet.archive, sheet.part, "row"):
        row_number = int(row.get("r", row_number + 1))
        if cells := _parse_row_cells(row, sheet.shared, sheet.formats):
            if row_number > MAX_ROWS or max(cells) >= MAX_COLUMNS:
                raise ValueError(f"row {row_number} reaches outside the sheet")
            yield row_number, cells


def _read_style_kinds(archive: zipfile.ZipFile, part: str) -> dict[str, int | None]:
    styles = ElementTree.fromstring(archive.read(part))
    format_codes = {
        int(num_fmt.attrib["numFmtId"]): num_fmt.get("formatCode", "")
        for num_fmt in styles.findall("{*}numFmts/*")
    }
    kind_by_format_id = BUILT_IN_FORMATS | {
        format_id: format_kind(code) for format_id, code in format_codes.items()
    }
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(style_index): kind_by_format_id.get(format_id)
        for style_index, format_id in enumerate(format_ids)
    }


def _open_sheets(content: bytes | None, is_typed: bool) -> dict[str, _Sheet]:
    """Return the workbook's sheets by name. A sheet is decompressed only when its rows are read."""
    archive, parts, shared_strings, style_kinds, formats = (
        zipfile.ZipFile(io.BytesIO(content or b"")),
        {},
        [],
        {},
        None,
    )
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _string_item_text(item) for item in _iter_elements(archive, part, "si")
            ]
        elif relationship.attrib["Type"].endswith("/styles") and is_typed:
            style_kinds = _read_style_kinds(archive, part)
    if is_typed:
        date1904_flags = [
            props.get("date1904")
            for props in _iter_elements(archive, "xl/workbook.xml", "workbookPr")
        ]
        formats = WorkbookFormats(
            style_kinds, "1" in date1904_flags or "true" in date1904_flags
        )
    sheet_attrs = [
        {name.rpartition("}")[2]: value for name, value in sheet.items()}
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
    ]
    return {
        attrs["name"]: _Sheet(archive, parts[attrs["id"]], shared_strings, formats)
        for attrs in sheet_attrs
    }


def _values_of_type(kind: type, cells: Cells) -> list:
    values = map(cells.get, range(max(cells, default=-1) + 1))
    return [value if isinstance(value, kind) else None for value in values]


def _parsed_rows(
    sheet: _Sheet, first_row: int, row_type: pa.DataType
) -> Iterator[pa.StructArray]:
    """Yield the same rows as ``parse_plain_rows``, but parse cell by cell to support any markup."""

    def to_row(row_number: int, cells: Cells) -> tuple:
        texts = _values_of_type(str, cells)
        numbers = _values_of_type(float, cells)
        kinds = (
            [[get_value_kind(cells.get(i)) for i in range(len(texts))]]
            if sheet.formats
            else []
        )
        return row_number, texts, numbers, *kinds

    rows = (
        to_row(row_number, cells)
        for row_number, cells in _iter_non_empty_rows(sheet)
        if row_number >= first_row
    )
    while chunk := list(islice(rows, ROWS_PER_CHUNK)):
        yield pa.array(chunk, row_type)


def _read_full_sheet(
    sheet: _Sheet, first_row: int, row_type: pa.DataType
) -> list[pa.StructArray]:
    """Buffer the whole sheet as compact Arrow arrays, so that a corrupt sheet produces no partial output."""
    if sheet.archive.getinfo(sheet.part).file_size >= _LONG_SHEET_BYTES:
        # On error, fall back to the XML parser. Only it can tell unusual markup from corruption and report the cause.
        with suppress(*_DAMAGE), sheet.archive.open(sheet.part) as stream:
            return list(
                parse_plain_rows(
                    stream, sheet.shared, sheet.formats, first_row, row_type
                )
            )
    return list(_parsed_rows(sheet, first_row, row_type))


def _read_sheet_chunks(
    sheet: _Sheet, header_row: int, row_type: pa.DataType, is_typed: bool
) -> list[dict]:
    """Return chunks of rows from ``header_row`` on, with headings. The header row appears exactly once, even if empty."""
    chunks, header = [], None
    for rows in _read_full_sheet(sheet, header_row, row_type):
        start = 0
        for header_index in (
            (rows.field("row_no").to_numpy() == header_row).nonzero()[0].tolist()
        ):
            chunks.append(rows[start:header_index])
            header = rows[header_index : header_index + 1]
            start = header_index + 1
        chunks.append(rows[start:])
    chunks = list(filter(len, chunks))
    header = header or pa.array(
        [{"row_no": header_row, "texts": [], "numbers": [], "kinds": []}], row_type
    )
    headings = (
        _build_typed_headings(header[0].as_py(), chunks)
        if is_typed
        else header.field("texts")[0].as_py()
    )
    last_chunk = pa.concat_arrays([*chunks[-1:], header])
    return [
        {"headings": headings, "rows": chunk} for chunk in (*chunks[:-1], last_chunk)
    ]


def _build_typed_headings(header: dict, chunks: Sequence[pa.StructArray]) -> list[str]:
    cells = zip(header["kinds"], header["texts"], header["numbers"])
    values = {
        i: text or TypedValue.of(kind, number)
        for i, (kind, text, number) in enumerate(cells)
        if kind
    }
    widths = [
        len(header["kinds"]),
        *(chunk.field("kinds").value_lengths().to_numpy().max() for chunk in chunks),
    ]
    return make_unique_names(
        format_heading(values.get(i, f"unnamed_{i}")) for i in range(max(widths))
    )


def _decode_workbook(
    content: bytes | None,
    wanted: Sequence[str] | None,
    read_sheet: Callable,
    is_typed: bool,
) -> Iterator[dict]:
    try:
        sheets = _open_sheets(content, is_typed)
    except _DAMAGE as error:
        yield {"error": f"{type(error).__name__}: {error}"}
        return
    yield {}
    for name in (name for name in sheets if wanted is None or name in wanted):
        try:
            chunks = read_sheet(sheets[name])
        except _DAMAGE as error:
            chunks = [{"error": f"{type(error).__name__} in sheet {name}: {error}"}]
        yield from ({"sheet_name": name, **chunk} for chunk in chunks)


def _to_record_batch(chunks: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    empty_rows = pa.array([], schema.field("rows").type.value_type)
    row_arrays = [empty_rows, *(chunk.pop("rows", empty_rows) for chunk in chunks)]
    rows_column = pa.ListArray.from_arrays(
        list(accumulate(map(len, row_arrays))), pa.concat_arrays(row_arrays)
    )
    return pa.RecordBatch.from_pylist(chunks, schema).set_column(
        len(schema) - 1, "rows", rows_column
    )


def _decode_files(
    files: DataFrame,
    content_col: str,
    sheets: Column | None,
    header_row: int | None,
    folder: FolderListing | None = None,
) -> DataFrame:
    """Return one row per file and one per sheet chunk. Without a ``header_row``, sheets are only checked for corruption.

    With a ``folder``, ``content_col`` holds the path of a file in that folder, and the cells are typed.
    """
    is_typed = folder is not None
    load_content = (
        partial(read_file, locator=folder.locate) if folder else lambda content: content
    )
    decoded_fields = StructType.fromDDL(
        f"{_STRETCH_FIELDS}, rows {_TYPED_ROWS if is_typed else _ROWS}"
    )
    schema = StructType([*files.drop(content_col).schema, *decoded_fields])
    arrow_schema = to_arrow_schema(schema)

    def read_sheet(sheet: _Sheet) -> list[dict]:
        if header_row is None:
            return list(deque(_iter_non_empty_rows(sheet), maxlen=0))
        return _read_sheet_chunks(
            sheet, header_row, arrow_schema.field("rows").type.value_type, is_typed
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_rows = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for chunk in _decode_workbook(
                load_content(file.pop(content_col)),
                file.pop("_sheets", None),
                read_sheet,
                is_typed,
            ):
                pending.append(file | chunk)
                n_rows += 1 + len(chunk.get("rows", ()))
                if n_rows >= ROWS_PER_CHUNK:
                    yield _to_record_batch(pending, arrow_schema)
                    pending, n_rows = [], 0
        yield _to_record_batch(pending, arrow_schema)

    repartitioned_df = files.repartition(folder.n_tasks) if folder else rebalance(files)
    return (
        repartitioned_df
        if sheets is None
        else repartitioned_df.withColumn("_sheets", sheets)
    ).mapInArrow(decode_batches, schema)


def decode_sheet_rows(
    files: DataFrame,
    content_col: str,
    header_row: int = 1,
    sheets: Column | None = None,
) -> DataFrame:
    """Decode the XLSX files in the binary column ``content_col``. The other columns are repeated on every row.

    Each file produces one row with a null ``sheet_name``, whose ``error`` is set if the file cannot be opened. A corrupt
    sheet produces a single row with its ``error`` and does not affect the other sheets. Every other sheet produces its
    ``header_row`` and the non-empty rows after it, with the 1-based Excel row number in ``row_no``. ``headings``,
    ``texts`` and ``numbers`` are indexed by column.

    ``sheets`` is an array expression naming the sheets to decode; the others are never decompressed.
    """
    return (
        _decode_files(files, content_col, sheets, header_row)
        .select("*", inline_outer("rows"))
        .drop("rows")
    )


def decode_typed_sheet_rows(
    folder: FolderListing, sheet: str, header_row: int
) -> DataFrame:
    """Like ``decode_sheet_rows``, but decode one sheet of each workbook in ``folder``, adding ``path`` and cell ``kinds``.

    Booleans, dates and times are stored in ``numbers``, as described in ``cell_formats.TypedValue``. Every non-empty
    column gets a unique heading: blank headings are named after their position, and duplicates are numbered.
    """
    files_df = folder.files.where(isnull("passed_over")).select(
        "path", col("path").alias("content")
    )
    chunks_df = _decode_files(files_df, "content", lit([sheet]), header_row, folder)
    return chunks_df.select("*", inline_outer("rows")).drop("rows")


def find_decoding_errors(files: DataFrame, content_col: str) -> DataFrame:
    """Return only the ``error`` rows of ``decode_sheet_rows``. Cell values are discarded in the Python worker."""
    return (
        _decode_files(files, content_col, None, None)
        .where(col("error").isNotNull())
        .drop("headings", "rows")
    )


def cell_text(index: Column | int) -> Column:
    """Return a cell of a ``decode_sheet_rows`` row as a string. Integers become plain digits, to preserve product codes."""
    number = get("numbers", index)
    integer_text = when(
        number == rint(number), number.try_cast("decimal(38,0)").cast("string")
    )
    return coalesce(get("texts", index), integer_text, number.cast("string"))


def read_xlsx_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the XLSX files at or under ``path`` as rows of ``path, modificationTime, length, content``."""
    return spark.read.load(
        path, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
