"""Vectorized fast path for large sheets, which decodes blocks of rows instead of looping over cells in Python.

Spreadsheet applications write rows in a small subset of XML. Each block is first validated against that subset, which
guarantees that it is well-formed and that every ``<`` starts a tag. Any other markup raises an error, and the caller
falls back to the XML parser in ``xlsx``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import IO
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamis.runtime import register_pickle_by_value
from tamis.sources.cell_formats import (
    BOOLEAN,
    FRACTIONAL,
    TEXT,
    WorkbookFormats,
    interpret_numbers,
    unescaped,
)

register_pickle_by_value(__name__)

ROWS_PER_CHUNK = 1024
# Sheet size limits of the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
_BLOCK_BYTES = 1 << 20


def _attributes_pattern(names: str) -> str:
    return "".join(rf'(?: {name}="[\w:. -]*")?' for name in names.split())


_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}
_TEXT_PATTERN = (
    r"(?:[^<>&\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]|" + "|".join(_ENTITIES) + ")*"
)
_FORMULA_PATTERN = (
    f"(?:<f{_attributes_pattern('aca t ref ca si')}(?: ?/>|>{_TEXT_PATTERN}</f>))?"
)
_CELL_CONTENT_PATTERNS = (
    rf'(?: t="n")?>{_FORMULA_PATTERN}<v>[-+.\deE]*</v></c>',
    rf' t="s"><v>\d+</v></c>| t="b">{_FORMULA_PATTERN}<v>[01]</v></c>| t="(?:str|e)">{_FORMULA_PATTERN}<v>{_TEXT_PATTERN}</v></c>',
    rf' t="inlineStr"><is><t(?: xml:space="preserve")?>{_TEXT_PATTERN}</t></is></c>',
    rf'(?: t="\w+")?(?: ?/>|>{_FORMULA_PATTERN}(?:<v ?/>)?</c>)',
)
_CELL_PATTERN = (
    rf'<c r="[A-Z]{{1,3}}\d+"(?: s="\d+")?(?:{"|".join(_CELL_CONTENT_PATTERNS)})'
)
_ROW_ATTRIBUTES = "spans s customFormat ht hidden customHeight outlineLevel collapsed thickTop thickBot ph x14ac:dyDescent"
_ROWS_PATTERN = rf'\A(?:[ \t\r\n]*<row r="\d+"{_attributes_pattern(_ROW_ATTRIBUTES)}(?: ?/>|>(?:{_CELL_PATTERN})*</row>))*\z'
_ATTRIBUTE_PATTERN = re.compile(r'(\w)="(\w+)"')
# Require UTF-8 and no DOCTYPE, which could change the meaning of the markup.
_SHEET_START_PATTERN = re.compile(
    rb"(?i)(\xef\xbb\xbf)?(<\?xml version=.1\.0.( encoding=.utf-8.)?( standalone=.\w+.)? ?\?>)?\s*<\w"
)


def parse_plain_rows(
    stream: IO[bytes],
    shared_strings: Sequence[str],
    formats: WorkbookFormats | None,
    first_row: int,
    row_type: pa.DataType,
) -> Iterator[pa.StructArray]:
    """Yield chunks of non-empty rows from ``first_row`` on. They are valid only if iteration ends without error."""
    for block in _iter_row_blocks(stream):
        row_numbers, row_indices, col_indices, attributes, raw_values = (
            _extract_raw_cells(block)
        )
        kinds, texts, numbers = _decode_cell_values(
            attributes, raw_values, shared_strings, formats
        )
        if row_numbers.max() > MAX_ROWS or col_indices.max(initial=0) >= MAX_COLUMNS:
            raise ValueError("a row reaches outside the sheet")
        selected_cells = np.flatnonzero(
            (kinds != 0) & (row_numbers[row_indices] >= first_row)
        )
        chunk_starts = np.flatnonzero(
            np.diff(row_indices[selected_cells] // ROWS_PER_CHUNK, prepend=-1)
        )
        for cell_indices in (
            selected_cells[start:end]
            for start, end in pairwise([*chunk_starts, len(selected_cells)])
        ):
            non_empty_rows, offsets, slots = _build_list_layout(
                cell_indices, row_indices[cell_indices], col_indices[cell_indices]
            )
            is_empty = slots < 0
            is_text = kinds[slots] == TEXT
            value_arrays = (
                texts.take(pa.array(slots, mask=is_empty | ~is_text)),
                pa.array(numbers[slots], mask=is_empty | is_text),
                pa.array(kinds[slots], mask=is_empty),
            )
            fields = list(row_type)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values, field.type)
                for field, values in zip(fields[1:], value_arrays)
            )
            yield pa.StructArray.from_arrays(
                [row_numbers[non_empty_rows], *list_arrays], fields=fields
            )


def _iter_row_blocks(stream: IO[bytes]) -> Iterator[bytes]:
    """Yield blocks of complete rows. The surrounding XML is validated last, with a placeholder row in their place."""
    head, opening_tag, pending = stream.read(_BLOCK_BYTES).partition(b"<sheetData>")
    if not opening_tag or not _SHEET_START_PATTERN.match(head):
        raise ValueError("the sheet does not start plainly")
    placeholder = b"<row><marker/></row>"
    while True:
        rows, closing_tag, pending = pending.rpartition(b"</row>")
        if block := rows + closing_tag:
            if not pc.match_substring_regex(
                pa.array([block]).cast(pa.string()), _ROWS_PATTERN
            )[0].as_py():
                raise ValueError("the rows are not plain")
            if b" x14ac:" in block:
                placeholder = b'<row x14ac:dyDescent=""><marker/></row>'
            yield block
        if not (next_bytes := stream.read(_BLOCK_BYTES)):
            break
        pending += next_bytes
    remaining_rows = [
        row
        for row in ElementTree.fromstring(
            head + opening_tag + placeholder + pending
        ).iter()
        if row.tag.endswith("}row")
    ]
    child_tags = [
        child.tag.rpartition("}")[2] for row in remaining_rows for child in row
    ]
    if child_tags != ["marker"] or not all(
        row.get("r", "0").isdecimal() for row in remaining_rows
    ):
        raise ValueError("the sheet does not end plainly")


def _extract_raw_cells(
    block: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Return the row numbers, and each non-empty cell's index into them, column index, attributes and raw value."""
    data = np.frombuffer(block, np.uint8)
    buffer = pa.py_buffer(block)
    tag_starts, tag_ends, quotes = (
        np.flatnonzero(data == character) for character in b'<>"'
    )

    def slice_strings(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
        )
        return segments.take(np.arange(1, len(segments), 2))

    tag_initials = data[tag_starts + 1]
    is_row = tag_initials == ord("r")
    is_cell = tag_initials == ord("c")
    value_tags = np.flatnonzero((tag_initials == ord("v")) | (tag_initials == ord("t")))
    value_tags = value_tags[tag_starts[value_tags + 1] > tag_ends[value_tags] + 1]
    cell_tags = np.flatnonzero(is_cell)[np.cumsum(is_cell)[value_tags] - 1]

    row_number_starts = tag_starts[is_row] + len('<row r="')
    address_starts = tag_starts[cell_tags] + len('<c r="')
    col_numbers = np.zeros(len(cell_tags), np.int64)
    for letter in (
        data[address_starts + i].astype(np.int64) - ord("A") + 1 for i in range(3)
    ):
        col_numbers = np.where(letter > 0, 26 * col_numbers + letter, col_numbers)
    return (
        slice_strings(row_number_starts, quotes[quotes.searchsorted(row_number_starts)])
        .cast(pa.int64())
        .to_numpy(),
        np.cumsum(is_row)[value_tags] - 1,
        col_numbers - 1,
        slice_strings(
            quotes[quotes.searchsorted(address_starts)] + 1, tag_ends[cell_tags]
        ),
        slice_strings(tag_ends[value_tags] + 1, tag_starts[value_tags + 1]),
    )


def _decode_cell_values(
    attributes: pa.Array,
    raw_values: pa.Array,
    shared_strings: Sequence[str],
    formats: WorkbookFormats | None,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each cell's kind (0 if it is treated as empty) and its text or numeric value."""
    encoded_attrs = attributes.dictionary_encode()
    parsed_attrs = [
        dict(_ATTRIBUTE_PATTERN.findall(attr_text))
        for attr_text in encoded_attrs.dictionary.to_pylist()
    ]
    attr_indices = encoded_attrs.indices.to_numpy()
    cell_types = [attrs.get("t", "n") for attrs in parsed_attrs]

    def has_cell_type(*target_types: str) -> np.ndarray:
        return np.array([cell_type in target_types for cell_type in cell_types], bool)[
            attr_indices
        ]

    is_number = has_cell_type("n")
    is_number_or_bool = has_cell_type("n", "b")
    is_shared = has_cell_type("s")
    kinds = np.zeros(len(raw_values), np.int8)
    texts = raw_values
    numbers = np.zeros(len(raw_values))
    numbers[is_number_or_bool] = (
        raw_values.filter(is_number_or_bool).cast(pa.float64()).to_numpy()
    )
    if formats:
        style_kinds = np.array(
            [formats.kinds.get(attrs.get("s", "0")) or 0 for attrs in parsed_attrs],
            np.int8,
        )
        style_kinds = style_kinds[attr_indices[is_number]]
        kinds[is_number], numbers[is_number] = interpret_numbers(
            numbers[is_number], style_kinds, formats.counts_from_1904
        )
        kinds[has_cell_type("b")] = BOOLEAN
    else:
        kinds[is_number] = FRACTIONAL

    if pc.match_substring(texts, "&").true_count:
        for entity, character in _ENTITIES.items():
            texts = pc.replace_substring(texts, entity, character)
    is_escaped = pc.and_(pc.match_substring(texts, "_x"), has_cell_type("inlineStr"))
    texts = _replace_with_mask(
        texts, is_escaped, list(map(unescaped, texts.filter(is_escaped).to_pylist()))
    )
    shared_indices = raw_values.filter(is_shared).cast(pa.int64()).to_numpy()
    texts = _replace_with_mask(
        texts, is_shared, [shared_strings[index] for index in shared_indices.tolist()]
    )
    kinds[
        has_cell_type("s", "str", "inlineStr")
        & (pc.binary_length(texts).to_numpy() > 0)
    ] = TEXT
    return kinds, texts, numbers


def _replace_with_mask(
    texts: pa.Array, mask: pa.Array | np.ndarray, replacements: list[str]
) -> pa.Array:
    return (
        pc.replace_with_mask(texts, mask, pa.array(replacements, pa.string()))
        if replacements
        else texts
    )


def _build_list_layout(
    cell_indices: np.ndarray, row_indices: np.ndarray, col_indices: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the non-empty rows, their Arrow list offsets, and the cell index for each slot (-1 if empty).

    Each row's list ends at its last non-empty cell.
    """
    is_row_start = np.diff(row_indices, prepend=-1) > 0
    offsets = np.append(
        0, np.cumsum(np.maximum.reduceat(col_indices, np.flatnonzero(is_row_start)) + 1)
    )
    slots = np.full(offsets[-1], -1)
    slots[offsets[np.cumsum(is_row_start) - 1] + col_indices] = cell_indices
    return row_indices[is_row_start], pa.array(offsets.astype(np.int32)), slots
