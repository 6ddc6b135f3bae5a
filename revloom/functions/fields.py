"""Parse typed fields from dump text. Invalid input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from revloom.functions.expressions import ColumnOrName, as_column, bind
from revloom.functions.xml import xml_text_prefix_first, xml_text

MISSING_ID = -1

# Accepted formats. Spark's casts alone would also accept padded numbers and date-only strings.
_ID_PATTERN = r"\A[+-]?[0-9]+\z"
_PARENT_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TEXT_SIZE_PATTERN = r'<text[^>]* bytes="([0-9]+)"'
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
_IP_ADDRESS_PATTERN = (
    r"\A(\d{1,3}(\.\d{1,3}){3}|\p{XDigit}{1,4}(:\p{XDigit}{1,4}){7})\z"
)


def parse_id(text: ColumnOrName) -> Column:
    """Parse a 64-bit ID, returning ``MISSING_ID`` for an empty string."""
    text = as_column(text)
    return when(text == "", MISSING_ID).when(
        text.rlike(_ID_PATTERN), text.try_cast("bigint")
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset, truncating to microseconds."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def parse_contributor(revision_xml: ColumnOrName) -> Column:
    """Extract the contributor's username, falling back to the IP address and then to ``''``."""
    username, ip_address = (
        xml_text_prefix_first(revision_xml, name) for name in ("username", "ip")
    )
    return bind(username, lambda name: when(name != "", name).otherwise(ip_address))


def parse_parent_id(revision_xml: ColumnOrName) -> Column:
    """Extract the parent revision ID, or null if there is none."""
    digits = regexp_extract(xml_text(revision_xml, "parentid"), _PARENT_ID_PATTERN, 0)
    return digits.try_cast("bigint")


def is_minor(revision_xml: ColumnOrName) -> Column:
    """Check whether a revision is flagged as a minor edit."""
    return as_column(revision_xml).contains("<minor")


def parse_text_bytes(revision_xml: ColumnOrName) -> Column:
    """Extract the declared text size in bytes, or null if it is missing (e.g. for hidden text)."""
    return regexp_extract(revision_xml, _TEXT_SIZE_PATTERN, 1).try_cast("int")


def is_ip_address(contributor: ColumnOrName) -> Column:
    """Check whether a contributor name is an IPv4 address or an uncompressed IPv6 address."""
    return as_column(contributor).rlike(_IP_ADDRESS_PATTERN)
