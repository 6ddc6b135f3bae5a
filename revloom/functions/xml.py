"""Extract elements from raw dump XML using regular expressions instead of an XML parser.

Page records are not well-formed documents: the first includes the file header and the last may be
truncated. An element named N is therefore matched as ``<N``, anything up to the next ``>``, the
shortest non-empty content, and ``</N>``. Content is not decoded or trimmed. As a result, a match on
an empty or self-closing element extends to the next closing tag, and any tag name prefixed with N
also starts a match.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    when,
)

from revloom.functions.expressions import ColumnOrName, bind

_TAG_NAME_PATTERN = re.compile(r"[^\W\d][\w.-]*")
_LONG_TEXT_BYTES = 2_048


def xml_elements(xml: ColumnOrName, tag: str) -> Column:
    """Return an array of non-overlapping ``tag`` elements in document order, tags included."""
    open_pattern, body_pattern = _build_element_patterns(tag)
    matches = regexp_extract_all(
        xml, lit(f"(?s)({open_pattern}{body_pattern})|{open_pattern}.*"), 1
    )
    return array_remove(matches, "")


def xml_text(xml: ColumnOrName, tag: str) -> Column:
    """Return the content of the first ``tag`` element at any depth, or ``''`` if there is none."""
    open_pattern, body_pattern = _build_element_patterns(tag)
    return regexp_extract(xml, f"(?s){open_pattern}(?:{body_pattern}|.*)", 1)


def xml_text_prefix_first(xml: ColumnOrName, tag: str) -> Column:
    """Return the same result as ``xml_text``, with a fast path for elements early in a long text.

    A regex search decodes its entire input, which can be megabytes. This version searches the prefix
    before the first closing tag, and falls back to the full text only if that tag closes no element.
    """
    open_pattern, _ = _build_element_patterns(tag)
    n_bytes = octet_length(xml)
    fallback = xml_text(xml, tag)

    def extract_content(prefix: Column) -> Column:
        content = regexp_extract(prefix, f"(?s){open_pattern}[^>]*>?(.*)", 1)
        is_unclosed = octet_length(prefix) == n_bytes
        return when(is_unclosed, "").when(content != "", content)

    fast_path = bind(substring_index(xml, f"</{tag}>", 1), extract_content)
    return coalesce(when(n_bytes > _LONG_TEXT_BYTES, fast_path), fallback)


def _build_element_patterns(tag: str) -> tuple[str, str]:
    """Build regex patterns for ``<tag`` and for the rest of the element, capturing its content.

    Together they are equivalent to ``<tag[^>]*>(.+?)</tag>`` but run in linear time. Content is
    consumed up to each ``<`` without backtracking. If an opening tag has no closing tag, no later
    one does either, so callers consume the remaining text at that point instead of rescanning it
    from every subsequent opening tag.
    """
    if not _TAG_NAME_PATTERN.fullmatch(tag):
        raise ValueError(f"not a plain XML element name: {tag!r}")
    escaped_tag = re.escape(tag)
    content_pattern = f".(?>[^<]*)(?:<(?!/{escaped_tag}>)[^<]*)*+"
    return f"<{escaped_tag}", f"(?>[^>]*)>({content_pattern})</{escaped_tag}>"
