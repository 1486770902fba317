"""Read cell values from the first sheet of an xlsx workbook inside a Spark task.

This module is shipped to the executors, so it imports nothing else from the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd

_PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)


class WorkbookError(Exception):
    """Raised when a workbook is unreadable or is missing a required header."""


def read_workbooks(
    headers: Sequence[str], batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Parse each ``path``/``content`` pair into the ``headers`` columns as text, plus the path."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                header_row, *rows = list(_read_first_sheet(content)) or [{}]
            except _PARSE_ERRORS as error:
                raise WorkbookError(
                    f"{path} is not a readable workbook: {error}"
                ) from error
            positions = {header: position for position, header in header_row.items()}
            if missing := [header for header in headers if header not in positions]:
                raise WorkbookError(f"{path} lacks the columns {', '.join(missing)}")
            records = [
                [*(row.get(positions[header]) for header in headers), path]
                for row in rows
            ]
            yield pd.DataFrame(records, columns=range(len(headers) + 1), dtype=object)


def _read_first_sheet(content: bytes) -> Iterator[dict[int, str]]:
    """Yield each non-empty row as a dict of its non-empty cells, keyed by column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        part_paths = {
            rel.get("Id"): posixpath.join("/xl", rel.get("Target"))[1:] for rel in rels
        }
        shared_strings = [
            _parse_string_item(item)
            for rel in rels
            if rel.get("Type").endswith("/sharedStrings")
            for item in ElementTree.fromstring(archive.read(part_paths[rel.get("Id")]))
        ]
        sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            ".//{*}sheet"
        )[0]
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        for _, element in ElementTree.iterparse(archive.open(part_paths[rel_id])):
            if element.tag.endswith("}row"):
                if cells := _parse_cells(element, shared_strings):
                    yield cells
                element.clear()


def _parse_cells(row: ElementTree.Element, shared: Sequence[str]) -> dict[int, str]:
    cells, position = {}, 0
    for cell in row.iterfind("{*}c"):
        position = _column_number(cell.get("r", "")) or position + 1
        value = cell.findtext("{*}v")
        if cell.get("t") == "inlineStr":
            value = "".join(map(_parse_string_item, cell.iterfind("{*}is")))
        elif cell.get("t") == "s" and value:
            value = shared[int(value)]
        if value and cell.get("t") != "e":
            cells[position] = value
    return cells


def _column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**i
        for i, letter in enumerate(reversed(letters))
    )


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich string item, decoding escapes such as ``_x000D_``."""
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
