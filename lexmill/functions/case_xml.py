"""Decode and parse legal case XML with a standards-compliant parser.

Spark's ``from_xml`` accepts some malformed documents and returns inline markup as text, and its
``xpath`` functions fail the job on the first bad file. This module runs expat on Arrow batches
instead. Expat does not fetch external entities and limits entity expansion.
"""

import codecs
import re
import sys
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Element path of each case part, relative to the root element, which may have any name.
PART_PATHS = {
    "name": "name",
    "AustLII": "AustLII",
    "catchphrase": "catchphrases/catchphrase",
    "sentence": "sentences/sentence",
}
_PARTS_SCHEMA = ", ".join(f"{part} array<string>" for part in PART_PATHS)
_PARTS_TYPE = pa.struct([(part, pa.list_(pa.string())) for part in PART_PATHS])
_DECODED_TYPE = pa.struct([("encoding", pa.string()), ("text", pa.string())])

_DECLARED_ENCODING = re.compile(r"""<\?xml\s[^>]*?encoding\s*=\s*["']([^"']*)["']""")

# Leading bytes of an XML declaration in UTF-16 without a byte order mark (BOM).
_BOMLESS_UTF16_PREFIXES = {b"<\0?\0": "utf-16-le", b"\0<\0?": "utf-16-be"}

# Allow only real character sets. Other Python codecs, such as unicode_escape, transform the text.
_SUPPORTED_CODECS = re.compile(
    r"utf-8|utf-16(-[lb]e)?|ascii|iso8859-\d+|cp\d+|tis-620"
    r"|(koi8-|mac-|euc_|shift_jis|iso2022_|gb|big5).*"
)
_CANONICAL_ENCODING_NAMES = {
    "iso8859-1": "ISO-8859-1",
    "ascii": "US-ASCII",
    "utf-8-sig": "UTF-8",
    "utf-16-le": "UTF-16",
    "utf-16-be": "UTF-16",
}


def _extract_parts(content: str | None) -> dict[str, list[str]] | None:
    # NUL is illegal in XML, but one near the start would make expat detect the input as UTF-16.
    if content is None or "\0" in content:
        return None
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(content, True)
    except expat.ExpatError:
        return None
    root = builder.close()
    return {
        part: ["".join(element.itertext()) for element in root.findall(path)]
        for part, path in PART_PATHS.items()
    }


def _detect_codec(raw: bytes) -> str:
    if raw.startswith(codecs.BOM_UTF8):
        return "utf-8-sig"
    if raw.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    bomless_codec = _BOMLESS_UTF16_PREFIXES.get(raw[:4])
    declaration = _DECLARED_ENCODING.match(raw.decode(bomless_codec or "latin-1"))
    codec = codecs.lookup(declaration[1]).name if declaration else "utf-8"
    if not _SUPPORTED_CODECS.fullmatch(codec):
        raise LookupError(f"{codec} is not a character set")
    return bomless_codec if bomless_codec and codec == "utf-16" else codec


def _decode_bytes(raw: bytes | None) -> dict[str, str] | None:
    if raw is None:
        return None
    try:
        codec = _detect_codec(raw)
        text = raw.decode(codec).encode("utf-8")
    except (LookupError, ValueError):
        return None
    return {
        "encoding": _CANONICAL_ENCODING_NAMES.get(codec, codec.upper()),
        "text": text,
    }


def parse_case(content: Column) -> Column:
    """Parse case XML into a struct of each part's texts in document order; null if malformed.

    An element's text is all character data inside it, with references decoded and no trimming.
    """

    @arrow_udf(_PARTS_SCHEMA)
    def parse_case_xml(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_parts(item.as_py()) for item in contents], _PARTS_TYPE
        )

    return parse_case_xml(content)


def decode_xml(raw_bytes: Column) -> Column:
    """Decode a file into a struct of ``encoding`` and ``text``; null if decoding fails.

    The encoding is taken from the byte order mark, then the XML declaration, and defaults to UTF-8.
    """

    @arrow_udf("encoding string, text string")
    def decode_xml_bytes(files: pa.Array) -> pa.Array:
        return pa.array([_decode_bytes(item.as_py()) for item in files], _DECODED_TYPE)

    return decode_xml_bytes(raw_bytes)
