"""Charset detection and strict decoding for saved web pages."""

from __future__ import annotations

import codecs
import re

from tamis.runtime import register_pickle_by_value
from tamis.sources.unpacking import codec_name, decoded

register_pickle_by_value(__name__)

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
_META_TAG = re.compile(
    rb"""<(?:
        meta ([\s/] (?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >
      | !-- .*? (?:-->|\Z)                                      # what a comment or a script holds is not markup
      | script[\s>] .*? (?:</script\s*>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_CONTENT_TYPE_CHARSET = re.compile(r"""charset\s*=\s*["']?([^\s"';]+)""", re.ASCII)
# Charset labels that Python does not recognize, mapped to the encodings browsers use for them.
_CHARSET_ALIASES = {
    "x-cp1252": "cp1252",
    "x-mac-roman": "mac-roman",
    "windows-874": "cp874",
    "x-sjis": "shift_jis",
}
# Pages labelled ISO-8859-1 are often encoded in Windows-1252, which has letters such as U+0153 in place of control codes.
_CP1252_TRANSLATION = {
    byte: bytes([byte]).decode("cp1252", "ignore") or chr(byte)
    for byte in range(0x80, 0xA0)
}


def page_charset(content: bytes) -> str:
    """Return the lowercase charset from the page's BOM or, failing that, its first declaration. Defaults to UTF-8."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return charset
    for tag in filter(None, (match[1] for match in _META_TAG.finditer(content))):
        attribute_matches = reversed(_ATTRIBUTE.findall(tag.lower().decode("latin-1")))
        attributes = {
            name: "".join(values).strip() for name, *values in attribute_matches
        }
        charset_match = _CONTENT_TYPE_CHARSET.search(attributes.get("content", ""))
        is_content_type = attributes.get("http-equiv") == "content-type"
        if label := attributes.get("charset", "").rstrip("/") or (
            is_content_type and charset_match and charset_match[1]
        ):
            # The declaration was readable as ASCII, so the page cannot be UTF-16 even if it is labelled as such.
            return "utf-8" if label.startswith("utf-16") else label
    return "utf-8"


def decode_page(content: bytes, charset: str) -> str:
    """Decode a page and strip its BOM. Raises ``UnusableFileError`` on bytes that are invalid in ``charset``."""
    encoding = _CHARSET_ALIASES.get(charset, charset)
    text = decoded(content, encoding).removeprefix("\ufeff")
    if codec_name(encoding) == "iso8859-1" and re.search(rb"[\x80-\x9f]", content):
        return text.translate(_CP1252_TRANSLATION)
    return text
