"""CSV dialects that read back exactly what they wrote, and single files on any storage."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Spark counts 4 MB for opening a file, so that a task would read some 30 small ones,
# and lists each folder in a task of its own.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(64 << 10), "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256"}

# Comma-separated, header row, fields quoted with '"' and inner quotes
# doubled; leading and trailing white space kept.  A null is written as an
# empty unquoted field and an empty string as "" so the two stay apart.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Reading: an unquoted empty field comes back as the null marker, which is
# then turned into null; a quoted "" stays an empty string.  The marker is
# the NUL character, which text fields do not carry.  Fields may span lines;
# a malformed line fails the read.
CSV_READ_OPTIONS = {
    **{k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in ("nullValue", "emptyValue")},
    "nullValue": "\u0000",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def csv_options(sep: str, write: bool) -> dict[str, str]:
    """The dialect above with another field separator."""
    return {**(CSV_WRITE_OPTIONS if write else CSV_READ_OPTIONS), "sep": sep}


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Meanwhile tasks read small files by the thousand, as long as every core has work."""
    usual = {setting: spark.conf.get(setting) for setting in SMALL_FILES_CONF}
    for setting, value in SMALL_FILES_CONF.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in usual.items():
            spark.conf.set(setting, value)


def read_file(path: str) -> bytes:
    """The content of one file, given by a plain absolute path or a URI."""
    store, place = FileSystem.from_uri(path)
    with store.open_input_stream(place) as stream:
        return stream.read()


def write_file(path: str, content: bytes) -> None:
    """Write one file, given by a plain absolute path or a URI, and the folders above it."""
    store, place = FileSystem.from_uri(path)
    store.create_dir(posixpath.dirname(place))
    with store.open_output_stream(place) as stream:
        stream.write(content)
