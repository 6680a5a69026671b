"""Unpack .xlsx files, which are zip archives of XML documents. This runs on executors.

A zip archive is not splittable, so one task unpacks each workbook. That task only splits the sheets
and shared strings into chunks, so the much slower XML parsing can run in parallel across tasks.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import sys
import zlib
from collections.abc import Iterator
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20

_SHEET_FIELDS = {
    "file_name": pa.string(),
    "from_1904": pa.bool_(),
    "sheet_no": pa.int32(),
    "sheet": pa.string(),
    "error": pa.string(),
}
_CHUNK_ARROW_SCHEMA = pa.schema(
    _SHEET_FIELDS | {"piece_no": pa.int64(), "last_row": pa.int64(), "xml": pa.string()}
)
CHUNK_SCHEMA = from_arrow_schema(_CHUNK_ARROW_SCHEMA)

_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    RuntimeError,
    SyntaxError,
    ValueError,
    zlib.error,
)
_ROW_START_PATTERN = re.compile(rb"""<(?:\w+:)?row\b(?:[^>]*?\sr=["'](\d+))?""")
_ENCODING_PATTERN = re.compile(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)""")
_UNPARSED_SECTION_DELIMITERS = (b"<![CDATA[", b"]]>"), (b"<!--", b"-->")


def cut_workbooks(
    books: Iterator[pa.RecordBatch], piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split workbooks (`file_name`, `content`) into XML chunks of sheets and shared strings.

    Shared string chunks have a null `sheet_no`.
    """
    for workbook in _iter_records(books):
        try:
            for chunk in _iter_workbook_chunks(
                ZipFile(io.BytesIO(workbook["content"])), piece_bytes
            ):
                yield pa.RecordBatch.from_pylist(
                    [workbook | chunk], _CHUNK_ARROW_SCHEMA
                )
        except _CORRUPT_FILE_ERRORS as error:
            yield pa.RecordBatch.from_pylist(
                [workbook | {"error": repr(error)}], _CHUNK_ARROW_SCHEMA
            )


def normalise_numeric_strings(values: pa.Array) -> pa.Array:
    """Format each string as the shortest plain decimal that round-trips to the same double.

    Non-numeric strings become null. Spark's own cast does not always give the shortest form:
    on Java 17, 2e23 becomes 1.9999999999999998E23.
    """

    def to_plain_decimal(value: str) -> str | None:
        try:
            return f"{Decimal(repr(float(value) + 0.0)):f}".removesuffix(".0")
        except ValueError:
            return None

    encoded = values.dictionary_encode()
    return pa.array(
        map(to_plain_decimal, encoded.dictionary.to_pylist()), pa.string()
    ).take(encoded.indices)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _iter_workbook_chunks(archive: ZipFile, piece_bytes: int) -> Iterator[dict]:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    member_paths = {
        key: posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
        for rel in relationships
        for key in (rel.get("Id"), posixpath.basename(rel.get("Type", "")))
    }
    shared_strings_path = member_paths.get("sharedStrings", "xl/sharedStrings.xml")
    if shared_strings_path in archive.namelist():
        for chunk_no, xml in enumerate(
            _split_xml(archive.open(shared_strings_path), piece_bytes, b"si", b"sst")
        ):
            yield {"piece_no": chunk_no, "xml": _decode_xml(xml)}
    uses_1904_epoch = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    for sheet_no, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet")):
        (rel_id,) = (
            value for key, value in sheet.attrib.items() if key.endswith("}id")
        )
        sheet_metadata = {
            "sheet_no": sheet_no,
            "sheet": sheet.get("name"),
            "from_1904": uses_1904_epoch,
        }
        last_row = 0
        chunks = _split_xml(
            archive.open(member_paths[rel_id]),
            piece_bytes,
            b"row",
            b"sheetData",
            b"worksheet",
        )
        for chunk_no, xml in enumerate(chunks):
            yield sheet_metadata | {
                "piece_no": chunk_no,
                "last_row": last_row,
                "xml": _decode_xml(xml),
            }
            for row_number in _ROW_START_PATTERN.findall(xml):
                last_row = int(row_number) if row_number else last_row + 1


def _split_xml(
    stream: IO[bytes], piece_bytes: int, item_tag: bytes, *parent_tags: bytes
) -> Iterator[bytes]:
    """Split XML into well-formed documents at `item_tag` element boundaries.

    `parent_tags` lists the enclosing elements from innermost to outermost.
    """
    parent_pattern = re.compile(rb"<((?:\w+:)?)%s(?:\s[^>]*)?>" % parent_tags[0])
    buffer = stream.read(piece_bytes)
    while block := stream.read(piece_bytes):
        if parent_match := parent_pattern.search(buffer):
            closing_tags = [
                b"</%s%s>" % (parent_match[1], tag) for tag in (item_tag, *parent_tags)
            ]
            head, separator, tail = buffer.rpartition(closing_tags[0])
            if separator and all(
                head.rfind(begin) <= head.rfind(end)
                for begin, end in _UNPARSED_SECTION_DELIMITERS
            ):
                yield head + b"".join(closing_tags)
                buffer = buffer[: parent_match.end()] + tail
        buffer += block
    yield buffer


def _decode_xml(xml: bytes) -> str:
    if xml.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return xml.decode("utf-16")
    if 0 in xml[:2]:
        return xml.decode("utf-16-le" if xml[0] else "utf-16-be")
    encoding_match = _ENCODING_PATTERN.match(xml)
    return xml.decode(encoding_match[1].decode() if encoding_match else "utf-8-sig")
