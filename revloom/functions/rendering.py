"""Format revisions and articles as plain text. Values are not escaped."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    left,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from revloom.functions.expressions import ColumnOrName, as_column, or_empty
from revloom.functions.instants import MICROS_PER_SECOND


def format_instant(ts: ColumnOrName) -> Column:
    """An instant in UTC like ``2013-03-01T10:00:00Z``, with 3 or 6 decimals only if needed."""
    # date_format would convert through the session time zone and shift times that fall in a DST gap.
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
    micros = pmod(unix_micros(ts), lit(MICROS_PER_SECOND))
    padded_micros = lpad(micros.cast("string"), 6, "0")
    fraction_digits = left(padded_micros, when(micros % 1_000 == 0, 3).otherwise(6))
    fraction = when(micros == 0, "").otherwise(concat(lit("."), fraction_digits))
    return concat(replace(datetime_str, lit(" "), lit("T")), fraction, lit("Z"))


def format_revision_line(revision: Column) -> Column:
    """Format a revision as ``rid,contributor,time`` with a leading tab."""
    return concat(
        lit("\t"),
        _join_with_commas(
            revision["rid"], revision["contributor"], format_instant(revision["ts"])
        ),
    )


def format_revision(revision: Column) -> Column:
    """Format a revision line with a trailing newline."""
    return concat(format_revision_line(revision), lit("\n"))


def format_article(
    aid: ColumnOrName = "aid",
    title: ColumnOrName = "title",
    revisions: ColumnOrName = "revisions",
) -> Column:
    """Format an article as an ``aid,title`` header followed by one line per revision."""
    history = array_join(transform(revisions, format_revision), "")
    return concat(_join_with_commas(aid, title), lit("\n"), history)


def format_pair(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Format a key-value pair as ``(key,value)``."""
    return concat(lit("("), _join_with_commas(key, value), lit(")"))


def _join_with_commas(*values: ColumnOrName) -> Column:
    return concat_ws(
        ",", *(or_empty(as_column(value).cast("string")) for value in values)
    )
