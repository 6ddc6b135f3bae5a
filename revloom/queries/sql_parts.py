"""DuckDB SQL fragments shared by the SQL equivalents of the queries."""


def utc_sql(ts: str = "ts") -> str:
    """Build SQL that converts a timestamp to UTC wall-clock time."""
    return f"make_timestamp(epoch_us({ts}))"


def year_sql(ts: str = "ts") -> str:
    """Build SQL that extracts the UTC year from a timestamp."""
    return f"year({utc_sql(ts)})::INT"


def revision_line_sql(revision: str) -> str:
    """Build SQL that formats a revision as text, without a trailing newline."""
    ts = f"{revision}.ts"
    formatted_ts = f"""strftime({utc_sql(ts)}, '%Y-%m-%dT%H:%M:%S') || CASE
        WHEN epoch_us({ts}) % 1000000 = 0 THEN ''
        WHEN epoch_us({ts}) % 1000 = 0 THEN strftime({utc_sql(ts)}, '.%g')
        ELSE strftime({utc_sql(ts)}, '.%f') END"""
    return f"concat(chr(9), {revision}.rid, ',', {revision}.contributor, ',', {formatted_ts}, 'Z')"


def elements_sql(xml: str, tag: str) -> str:
    """Build SQL that extracts all XML elements with the given tag."""
    return f"regexp_extract_all({xml}, '(?s)<{tag}[^>]*>.+?</{tag}>')"


def text_sql(xml: str, tag: str) -> str:
    """Build SQL that extracts the text of the first XML element with the given tag."""
    return f"regexp_extract({xml}, '(?s)<{tag}[^>]*>(.+?)</{tag}>', 1)"


def contributor_sql(xml: str) -> str:
    """Build SQL that extracts a revision element's username, falling back to its IP address."""
    return f"coalesce(nullif({text_sql(xml, 'username')}, ''), {text_sql(xml, 'ip')})"


def parsed_sql(records: str) -> str:
    """Build SQL that adds parsed ``aid``, ``title``, ``revisions``, ``status``, ``bad_value``."""

    def parse_id_sql(text: str) -> str:
        return f"""CASE WHEN {text} = '' THEN -1
            WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"""

    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    timestamp_pattern = (
        rf"\d{{4}}-\d\d-\d\dT{time_pattern}(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    )
    return f"""(
    WITH texts AS (
        SELECT *, {text_sql("page_xml", "id")} AS id_text, {text_sql("page_xml", "title")} AS title,
            [{{rid: {text_sql("x", "id")}, ts: {text_sql("x", "timestamp")},
               contributor: {contributor_sql("x")}}}
             FOR x IN {elements_sql("page_xml", "revision")}] AS texts
        FROM {records}),
    typed AS (
        SELECT *, {parse_id_sql("id_text")} AS aid,
            [{{rid: {parse_id_sql("t.rid")}, contributor: t.contributor,
               ts: CASE WHEN regexp_full_match(t.ts, '{timestamp_pattern}')
                   THEN TRY_CAST(t.ts AS TIMESTAMPTZ) END}} FOR t IN texts] AS revisions
        FROM texts),
    faults AS (
        SELECT *, list_position([r.rid IS NULL FOR r IN revisions], true) AS bad_rid,
            list_position([r.ts IS NULL FOR r IN revisions], true) AS bad_ts
        FROM typed)
    SELECT *,
        CASE WHEN aid IS NULL THEN 'bad_page_id' WHEN bad_rid > 0 THEN 'bad_revision_id'
             WHEN bad_ts > 0 THEN 'bad_timestamp' WHEN len(revisions) = 0 THEN 'no_revisions'
             ELSE 'ok' END AS status,
        CASE WHEN aid IS NULL THEN id_text WHEN bad_rid > 0 THEN texts[bad_rid].rid
             ELSE texts[bad_ts].ts END AS bad_value
    FROM faults)"""


def flat_sql(articles: str) -> str:
    """Build SQL that explodes articles into one row per revision."""
    return f"""(
    SELECT * EXCLUDE (entry), entry.rid, coalesce(entry.contributor, '') AS contributor, entry.ts,
        {year_sql("entry.ts")} AS year
    FROM (SELECT * EXCLUDE (revisions), unnest(revisions) AS entry,
              (generate_subscripts(revisions, 1) - 1)::INT AS pos
          FROM {articles}))"""


def sessions_sql(edits: str) -> str:
    """Build SQL that sessionizes edits by contributor, adding a ``session_no`` column."""
    return f"""(
    WITH times AS (
        SELECT *,
            epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY contributor ORDER BY ts) AS gap
        FROM (SELECT DISTINCT contributor, ts FROM {edits})),
    numbered AS (
        SELECT contributor, ts,
            1 + count(*) FILTER (gap > 3600000000) OVER (PARTITION BY contributor ORDER BY ts)
            AS session_no
        FROM times)
    SELECT * FROM {edits} JOIN numbered USING (contributor, ts))"""


# Export files split into page records.
EXPORTED_RECORDS = """(
    SELECT * REPLACE (page_xml || '</page>' AS page_xml)
    FROM (SELECT file_id, dump_no, received_at,
              unnest(string_split(file_xml, '</page>')) AS page_xml,
              generate_subscripts(string_split(file_xml, '</page>'), 1) AS piece
          FROM export_files)
    WHERE page_xml <> '')"""

# Valid articles parsed from the raw pages.
LOADED_ARTICLES = f"""(
    SELECT record_id, dump_no, aid, title, {text_sql("page_xml", "ns")} AS ns, revisions
    FROM {parsed_sql("raw_pages")} WHERE status = 'ok')"""

# An article rendered as text.
RENDERED_ARTICLE = f"""concat(aid, ',', title, chr(10),
    array_to_string([{revision_line_sql("r")} || chr(10) FOR r IN revisions], ''))"""

_CALENDAR_COLUMNS = f"{year_sql()} AS year, {utc_sql()}::DATE AS day"

# All revision rows, with year and day added and null titles and contributors set to ''.
REVISION_ROWS = f"""(
    SELECT * REPLACE (coalesce(title, '') AS title, coalesce(contributor, '') AS contributor),
        {_CALENDAR_COLUMNS}
    FROM revisions)"""

# Revision rows whose contributor is not hidden.
ATTRIBUTED_ROWS = f"(SELECT * FROM {REVISION_ROWS} WHERE contributor <> '')"

# Revisions deduplicated by article id and revision id.
UNIQUE_REVISIONS = f"""(
    SELECT *, {_CALENDAR_COLUMNS}
    FROM (SELECT aid, rid, max(pos) AS pos, coalesce(max(contributor), '') AS contributor,
              max(ts) AS ts, max(parent_rid) AS parent_rid, max(text_bytes) AS text_bytes,
              max(sha1) AS sha1
          FROM revisions GROUP BY aid, rid))"""

# Feed deliveries with a non-null revision id and timestamp.
VALID_DELIVERIES = f"""(
    SELECT * REPLACE (coalesce(title, '') AS title, coalesce(contributor, '') AS contributor),
        {_CALENDAR_COLUMNS}
    FROM revision_feed WHERE rid IS NOT NULL AND ts IS NOT NULL)"""
