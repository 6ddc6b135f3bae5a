"""Input table schemas as DDL strings."""

REVISION = "struct<rid:bigint,contributor:string,ts:timestamp>"

# Raw XML from the dumps, one row per page record.
RAW_PAGES = "record_id bigint, dump_no int, file_name string, page_xml string"

# Small XML files with a few pages each, one row per file.
EXPORT_FILES = "file_id bigint, dump_no int, received_at timestamp, file_xml string"

# Pages with their revisions nested in source order.
ARTICLES = f"dump_no int, aid bigint, title string, revisions array<{REVISION}>"

# One row per loaded revision.
REVISIONS = (
    "rid bigint, dump_no int, aid bigint, title string, pos int, contributor string, "
    "ts timestamp, parent_rid bigint, minor boolean, summary string, text_bytes int, sha1 string"
)

# Streaming revisions with at-least-once delivery; records may be late, corrected or malformed.
REVISION_FEED = (
    "delivery_id bigint, arrived_at timestamp, dump_no int, aid bigint, title string, "
    "rid bigint, contributor string, ts timestamp"
)

# Accounts manually labeled as bot or human.
CONTRIBUTOR_LABELS = "contributor string, is_bot boolean, held_out boolean"

TABLES = {
    "raw_pages": RAW_PAGES,
    "export_files": EXPORT_FILES,
    "articles": ARTICLES,
    "revisions": REVISIONS,
    "revision_feed": REVISION_FEED,
    "contributor_labels": CONTRIBUTOR_LABELS,
}
