"""Parse a single CSV file inside a task, for cases where Spark's parser would lose data.

The header is the first non-blank line, regardless of its length.
"""

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import dropwhile, islice
from typing import BinaryIO

# Decoded text never contains a lone surrogate, so one is a safe placeholder for a bare CR.
_LONE_CR = re.compile(r"\r(?!\n)")
_STAND_IN = "\ud800"


def has_complete_header(head: bytes) -> bool:
    """Return whether a file's leading bytes contain the complete header line."""
    return bool(re.search(rb"[\r\n]", head.removeprefix(codecs.BOM_UTF8).lstrip()))


def read_header(stream: BinaryIO) -> list[str]:
    return next(_parse(islice(_lines_from_header(stream, newline=""), 1)), [])


def read_records(stream: BinaryIO) -> Iterator[list[str]]:
    """Yield the records after the header, skipping empty lines.

    A record ends at an unquoted LF or CRLF. All other CRs and whitespace are preserved as data.
    """
    lines = islice(_lines_from_header(stream, newline="\n"), 1, None)
    for fields in filter(None, _parse(_LONE_CR.sub(_STAND_IN, line) for line in lines)):
        yield [field.replace(_STAND_IN, "\r") for field in fields]


def _lines_from_header(stream: BinaryIO, newline: str) -> Iterator[str]:
    return dropwhile(
        str.isspace, io.TextIOWrapper(stream, "utf-8-sig", "replace", newline)
    )


def _parse(lines: Iterator[str]) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return csv.reader(lines)
