"""Detect a page's encoding and decode it. Spark's ``decode`` supports few charsets and fails on invalid bytes."""

import codecs
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.markup import declared_charsets

DEFAULT_ENCODING = "utf-8"

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}

# Maps Python codec names for web encodings to the encoding the HTML standard uses when each is declared.
_ENCODING_ALIASES = {
    r"utf-(?:8|16.*)": "utf-8",
    r"ascii|iso8859-1": "windows-1252",
    r"cp(125\d)": r"windows-\1",
    r"iso(8859-\d+)": r"iso-\1",
    r"koi8-[ru]|gbk|gb2312|gb18030|big5|euc_jp|euc_kr|shift_jis": r"\g<0>",
}


def decode_page(data: bytes) -> tuple[str, str]:
    """Decode a page and return its text and encoding.

    Uses the byte order mark if present, then the first supported charset declaration, then UTF-8.
    Undecodable bytes are replaced with U+FFFD.
    """
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if data.startswith(bom):
            return data[len(bom) :].decode(encoding, "replace"), encoding
    declared_encodings = map(
        _resolve_encoding, declared_charsets(data.decode("latin-1"))
    )
    encoding = next(filter(None, declared_encodings), DEFAULT_ENCODING)
    return data.decode(encoding, "replace"), encoding


def _resolve_encoding(label: str) -> str | None:
    try:
        name = codecs.lookup(label).name
    except (LookupError, ValueError):
        return None
    encodings = (
        match.expand(template)
        for pattern, template in _ENCODING_ALIASES.items()
        if (match := re.fullmatch(pattern, name))
    )
    return next(encodings, None)


def decoded(content: Column) -> Column:
    """Decode binary file content into a struct of ``html`` and ``encoding``."""
    # Pickle by value so the package doesn't need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])

    @F.arrow_udf("struct<html: string, encoding: string>")
    def decode_pages(pages: pa.Array) -> pa.Array:
        result_type = pa.struct([("html", pa.string()), ("encoding", pa.string())])
        return pa.array([decode_page(data.as_py()) for data in pages], result_type)

    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF call for each field access.
    return decode_pages.asNondeterministic()(content)
