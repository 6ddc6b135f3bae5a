"""Synthetic test data. All names, IP addresses and malformed XML here are fictitious."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revloom import schemas
from revloom.sources.tables import fill_null_strings
from tests.support import parse_utc

# Names that differ only slightly, or that sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "Quorvelith",
        "quorvelith",
        "Quorvelith ",
        "007",
        'a,"b"',
        "A &amp; B",
    ),
    *("René", "René", "～", "\U0001f600", "192.0.2.1", "192.0.2.1\n", "192.0.2"),
    "2001:db8:0:0:0:0:A:1",
]

# Intervals that fall exactly on, or just miss, the session, day and long-inactivity thresholds.
_MICROSECOND = timedelta(microseconds=1)
_SHORT_INTERVALS = [
    timedelta(0),
    _MICROSECOND,
    timedelta(milliseconds=1500),
    timedelta(minutes=15),
]
_LONG_INTERVALS = [
    threshold + offset
    for threshold in (
        timedelta(hours=1),
        timedelta(days=1),
        timedelta(days=30),
        timedelta(days=180),
    )
    for offset in (timedelta(0), timedelta(0), _MICROSECOND)
]


def revision_xml(
    rid: int | str, ts: str, user: str | None = None, text: str = ""
) -> str:
    """Build a revision element. A dotted ``user`` is an IP address; a missing one is marked deleted."""
    if not user:
        contributor = '<contributor deleted="deleted" />'
    elif "." in user:
        contributor = f"<contributor><ip>{user}</ip></contributor>"
    else:
        contributor = (
            f"<contributor><username>{user}</username><id>501</id></contributor>"
        )
    header = (f"<id>{rid}</id>" if rid != "" else "") + (
        f"<timestamp>{ts}</timestamp>" if ts else ""
    )
    body = (
        f'<text bytes="{len(text)}">{text}</text>'
        if text
        else '<text deleted="deleted" />'
    )
    return f"<revision>{header}{contributor}{body}</revision>\n"


def page_xml(aid: int | str, title: str, *revisions: str) -> str:
    """Build a page element, omitting the id or title if empty."""
    header = (f"<title>{title}</title>" if title else "") + (
        f"<id>{aid}</id>" if aid != "" else ""
    )
    return f"\n<page>{header}\n{''.join(revisions)}</page>"


def dump_xml(*pages: str) -> str:
    """Build a complete XML dump from page elements."""
    return f"<wiki>\n<siteinfo><sitename>Demo</sitename></siteinfo>{''.join(pages)}\n</wiki>\n"


FIRST_DUMP = dump_xml(
    page_xml(
        1,
        "Alpha &amp; Co",
        revision_xml(11, "2013-03-01T10:00:00Z", "ann"),
        revision_xml(12, "2013-12-31T23:30:00Z", "ann"),
        revision_xml(13, "2014-02-01T00:00:00Z", "192.0.2.1"),
    ),
    page_xml(
        2,
        "Beta",
        revision_xml(21, "2014-05-05T05:05:05Z", "007"),
        revision_xml(22, "2012-06-06T06:06:06Z", "ann"),
        revision_xml(23, "2014-07-07T07:07:07Z"),
    ),
    page_xml(3, "Empty"),
    page_xml(4, "Beta", revision_xml(41, "2013-08-08T08:08:08Z", "007")),
)
SECOND_DUMP = dump_xml(
    page_xml(
        5,
        "Gamma",
        revision_xml(51, "2013-01-15T00:00:00Z", "ann"),
        revision_xml(52, "2013-02-15T00:00:00Z", "Ann"),
        revision_xml(53, "2013-03-15T00:00:00Z"),
        revision_xml(54, "2015-04-15T00:00:00Z", "007"),
    )
)
MALFORMED_DUMP = dump_xml(
    page_xml(6, "Sound", revision_xml(61, "2013-01-01T00:00:00Z", "ann")),
    page_xml(
        7,
        "Damaged",
        revision_xml(71, "2013-01-01T00:00:00Z", "bob"),
        revision_xml(72, "2013-01-02", "bob"),
    ),
)


def write_file(path: Path, text: str) -> str:
    """Write text to a file, preserving line endings, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def create_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.TABLES[table_name]))
    )


def create_df(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    """Return the result of ``create_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(create_arrow_table(table_name, records))


def create_revisions_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a flat revisions DataFrame with null strings filled, as the operators expect."""
    return fill_null_strings(create_df(spark, "revisions", records))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, skewed so one page and one bot each have a third of the revisions."""
    rng = random.Random(seed)
    revisions = _generate_revisions(rng)
    bot_labels = [True, False, None]
    return {
        "revisions": revisions,
        "articles": _generate_articles(rng, revisions),
        "revision_feed": _generate_feed(rng, revisions),
        "raw_pages": _generate_raw_pages(rng),
        "export_files": _generate_export_files(rng),
        "contributor_labels": [
            {"contributor": name, "is_bot": bot_labels[i % 3], "held_out": i % 4 == 1}
            for i, name in enumerate(["Bot", "Unseen", *EDGE_CASE_NAMES[1:]])
        ],
    }


def _generate_contributor(rng: random.Random) -> str | None:
    return rng.choice(
        ["Bot", rng.choice(EDGE_CASE_NAMES), f"user{int(rng.paretovariate(0.7))}"]
    )


def _generate_timestamps(rng: random.Random, start: str, n: int) -> list[datetime]:
    timestamps = [parse_utc(start)]
    while len(timestamps) < n:
        intervals = _LONG_INTERVALS if rng.random() < 0.2 else _SHORT_INTERVALS
        timestamps.append(timestamps[-1] + rng.choice(intervals))
    return timestamps[:n]


def _generate_revisions(rng: random.Random) -> list[dict]:
    revisions = []
    revision_counts = (
        {7: 220, 8: 97, 9: 99, -1: 6, 2**62: 12}
        | dict.fromkeys(range(20, 45), 9)
        | {45: 1}
    )
    for aid, n_revisions in revision_counts.items():
        first_rid = 2**33 + len(revisions)
        start = f"{rng.choice([2000, 2011, 2012, 2012, 2013, 2016])}-12-31T23:00:00"
        for pos, ts in enumerate(_generate_timestamps(rng, start, n_revisions)):
            rid = first_rid + pos
            parent_rids = [rid - 1] * 12 + [
                None,
                rid,
                rid + 1,
                rid - 2,
                rid - 2,
                first_rid,
                5,
            ]
            revisions.append(
                {
                    "rid": rid,
                    "dump_no": 3 if aid == 44 else 1 + aid % 2,
                    "aid": aid,
                    "title": rng.choice([f"Page {aid % 5}", None]),
                    "pos": rng.choice([pos] * 9 + [0]),
                    "contributor": (
                        f"crew{pos % 6}"
                        if aid in (20, 21, 22)
                        else _generate_contributor(rng)
                    ),
                    "ts": ts,
                    "parent_rid": rng.choice(parent_rids),
                    "minor": rng.random() < 0.3,
                    "summary": rng.choice([None, "", "tidy"]),
                    "text_bytes": rng.choice([None, 0, 2**31 - 1, *range(100, 110)]),
                    "sha1": rng.choice([None, "", "a", "a", "b", f"text{rid}"]),
                }
            )
    pre_epoch_ts = parse_utc("1969-12-31T23:59:59.5")
    overrides = [
        {"dump_no": 2},
        {"contributor": None},
        {"ts": pre_epoch_ts},
        {"aid": 23},
    ]
    revisions += [row | rng.choice(overrides) for row in rng.sample(revisions, 30)]
    revisions += [revisions[3]] * 60
    rng.shuffle(revisions)
    return revisions


def _generate_articles(rng: random.Random, revisions: list[dict]) -> list[dict]:
    pages: dict[tuple, dict] = {}
    for row in revisions:
        page = {name: row[name] for name in ("dump_no", "aid", "title")} | {
            "revisions": []
        }
        revision = {name: row[name] for name in ("rid", "contributor", "ts")}
        pages.setdefault((row["dump_no"], row["aid"]), page)["revisions"].append(
            revision
        )
    articles = list(pages.values())
    articles += [
        {"dump_no": n, "aid": 99, "title": "Empty", "revisions": []} for n in (1, 4)
    ]
    return articles + [rng.choice(articles[5:-2])] * 20


def _generate_feed(rng: random.Random, revisions: list[dict]) -> list[dict]:
    new_rows = [
        {
            "rid": 2**34 + i,
            "dump_no": rng.choice([1, 1, 2, 2, 3]),
            "aid": rng.choice([7, 8, 9, 500, 500, 500]),
            "title": rng.choice(["Live", None]),
            "contributor": _generate_contributor(rng),
            "ts": ts,
        }
        for i, ts in enumerate(_generate_timestamps(rng, "2016-12-31T23:00:00", 260))
    ]
    overrides = [
        {},
        {"rid": None},
        {"ts": None},
        {"contributor": None},
        {"contributor": "Fixed"},
    ]
    redelivered_rows = [
        row | rng.choice(overrides) for row in rng.sample(new_rows + revisions[:80], 90)
    ]
    shifted_rows = [
        row | {"ts": row["ts"] + timedelta(minutes=5), "dump_no": 2}
        for row in new_rows[::25]
    ]
    deliveries = new_rows + redelivered_rows + shifted_rows + [new_rows[0]] * 40
    rng.shuffle(deliveries)

    def generate_arrival_time(ts: datetime | None) -> datetime:
        midnight = (ts or new_rows[0]["ts"]).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        cutoff = midnight + timedelta(hours=25)
        return rng.choice(
            [midnight, cutoff - _MICROSECOND, cutoff, cutoff + timedelta(days=40)]
        )

    return [
        row
        | {"delivery_id": 3 * i - 50, "arrived_at": generate_arrival_time(row["ts"])}
        for i, row in enumerate(deliveries)
    ]


def _generate_page_xml(rng: random.Random) -> str:
    def maybe_inject_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def generate_revision() -> str:
        month_day_time = rng.choice(
            ["12-31T23:59:59", "01-01T00:00:00", "06-15T12:30:00"]
        )
        fraction = rng.choice(["", "", ".5", ".000", ".00025", ".123456789"])
        utc_offset = rng.choice(["Z", "Z", "+05:30", "-08:00"])
        ts = f"{rng.choice([2012, 2013, 2014])}-{month_day_time}{fraction}{utc_offset}"
        words = rng.choices(
            ["a", "A", "b", "c d", "&amp;", "\U0001f600", "\t", "\r\n"], k=4
        )
        xml = revision_xml(
            maybe_inject_edge_case(
                rng.randrange(2**40), "", "+7", "-3", " 12 ", "9" * 19, "٣"
            ),
            maybe_inject_edge_case(
                ts, "", "2013-01-02", "2013-02-29T00:00:00Z", f"{ts}\n", ts.lower()
            ),
            _generate_contributor(rng),
            maybe_inject_edge_case(" ".join(words), ""),
        )
        parent = rng.choice(["", "<parentid>12</parentid>", "<parentid>x</parentid>"])
        optional_tags = parent + rng.choice(
            ["", "<minor />", "<comment>why</comment><sha1>s</sha1>"]
        )
        stray_tag = maybe_inject_edge_case("", "<revision />", "<revision>")
        return xml.replace("<text", f"{optional_tags}<text") + stray_tag

    revisions = [generate_revision() for _ in range(rng.choice([0, 1, 2, 3, 5]))]
    aid = maybe_inject_edge_case(rng.choice([7, 8, 20, 21, 99, 600]), "", "-1", "p3")
    xml = page_xml(
        aid, rng.choice(["", "T", " padded ", "\U0001f600", "～"]), *revisions
    )
    return xml.replace(
        "<page>", "<page>" + rng.choice(["", "<ns>0</ns>", "<ns>1</ns>"])
    )


def _generate_raw_pages(rng: random.Random) -> list[dict]:
    records = []
    for dump_no, file_name in [
        (1, "a.xml"),
        (1, "b c.xml"),
        (2, "a.xml"),
        (3, "d.xml"),
    ]:
        pages = [_generate_page_xml(rng) for _ in range(25)]
        trailer = rng.choice(["\n</wiki>\n", _generate_page_xml(rng)[:-30]])
        fragments = ["<wiki>" + pages[0], *pages[1:], pages[1], trailer]
        records += [
            {"dump_no": dump_no, "file_name": file_name, "page_xml": xml}
            for xml in fragments
        ]
    return [record | {"record_id": 10 - i} for i, record in enumerate(records)]


def _generate_export_files(rng: random.Random) -> list[dict]:
    files = [
        dump_xml(*(_generate_page_xml(rng) for _ in range(n_pages)))
        for n_pages in (0, 1, 4, 9, 9, 9)
    ]
    duplicate = files[3]
    truncated = files[4][:-200]
    with_crlf = files[2].replace("\n", "\r\n")
    files += ["", "\ufeff</page></page> </page>", duplicate, truncated, with_crlf]
    timestamps = [parse_utc("2016-01-01T00:00:00"), parse_utc("2016-02-01T00:00:00")]
    return [
        {
            "file_id": i,
            "dump_no": 1 + i % 2,
            "received_at": rng.choice(timestamps),
            "file_xml": xml,
        }
        for i, xml in enumerate(files)
    ]
