"""Tests for column expressions, using synthetic and deliberately malformed input."""

import random
import re
import time

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat, size, struct

from revloom import schemas
from revloom.functions import fields, instants, rendering
from revloom.functions import revision_lists as lists
from revloom.functions.xml import xml_text_prefix_first, xml_elements, xml_text
from tests.support import parse_utc, rows, setting


def apply(spark, function, values, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in rows(input_df.select(function(col("value"))))]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply(spark, function, cases, data_type), strict=True)) == cases
    )


def test_xml_text_returns_raw_content_of_first_match(spark):
    cases = {
        '<id k="v">3</id>': "3",
        "<parentid>9</parentid><id>3</id>": "3",
        "<ID>3</ID>": "",
        "<id> a&amp;\r\nb </id><id>2</id>": " a&amp;\r\nb ",
        "<idx>9</idx><id>3</id>": "9</idx><id>3",
        "<id></id>": "",
        "<id></id><x/><id>B</id>": "</id><x/><id>B",
        "<id /><id>4</id>": "<id>4",
        "<id>3": "",
    }
    assert_maps(spark, lambda xml: xml_text(xml, "id"), cases)


def test_xml_functions_match_non_greedy_reference_regex(spark):
    rng = random.Random(3)
    tokens = [
        "<a>",
        "</a>",
        "<a",
        "<a />",
        "<ab>",
        "</a",
        ">",
        "<",
        "/",
        "x",
        "\n",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000)]
    texts += [text + " " * 3_000 for text in texts]
    expected_matches = [
        list(re.finditer(r"(?s)<a[^>]*>(.+?)</a>", text)) for text in texts
    ]
    elements = apply(spark, lambda xml: xml_elements(xml, "a"), texts)
    assert elements == [
        tuple(match[0] for match in matches) for matches in expected_matches
    ]
    first_texts = [matches[0][1] if matches else "" for matches in expected_matches]
    assert apply(spark, lambda xml: xml_text(xml, "a"), texts) == first_texts
    assert (
        apply(spark, lambda xml: xml_text_prefix_first(xml, "a"), texts) == first_texts
    )


def test_xml_matching_runs_in_linear_time_without_stack_overflow(spark):
    unclosed = repeat(lit("<a /> text"), 500_000)
    long_element = concat(lit("<a>"), repeat(lit("<b>"), 500_000), lit("</a>"))
    sizes = [size(xml_elements(unclosed, "a")), length(xml_text(long_element, "a"))]
    start_time = time.monotonic()
    assert rows(spark.range(1).select(*sizes, xml_text(unclosed, "a"))) == [
        (0, 1_500_000, "")
    ]
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize("name", ["", "1a", "a b", "a>", "a|b", ".*", "a\n"])
def test_rejects_invalid_element_names(spark, name):
    with pytest.raises(ValueError, match="plain XML element name"):
        xml_elements("page_xml", name)


def test_dot_in_element_name_is_matched_literally(spark):
    assert_maps(
        spark,
        lambda xml: xml_text(xml, "a.b"),
        {"<a.b>1</a.b>": "1", "<axb>1</axb>": ""},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_id(spark, ansi):
    cases = {
        "": -1,
        "007": 7,
        "+7": 7,
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    cases |= dict.fromkeys([str(2**63), " 12 ", "12\n", "1.0", "1e3", "x", "-", "٣"])
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_maps(spark, fields.parse_id, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp(spark, ansi):
    cases = {
        "2012-02-29T23:59:59Z": parse_utc("2012-02-29T23:59:59"),
        "2013-01-01T00:00:00.5+05:30": parse_utc("2012-12-31T18:30:00.5"),
        "2013-01-01T00:00:00.999999999-08:00": parse_utc("2013-01-01T08:00:00.999999"),
    }
    invalid_times = [
        "",
        "T10:00Z",
        "T10:00:00",
        " 10:00:00Z",
        "T24:00:00Z",
        "T10:00:60Z",
    ]
    invalid_times += [
        "T10:00:00.Z",
        "T10:00:00.1234567890Z",
        "T10:00:00+0530",
        "T10:00:00Z\n",
    ]
    cases |= dict.fromkeys(
        ["", "2013-02-29T10:00:00Z", *(f"2013-01-02{t}" for t in invalid_times)]
    )
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_maps(spark, fields.parse_timestamp, cases)


def test_parse_contributor_prefers_username_and_falls_back_to_ip(spark):
    cases = {
        "<ip>192.0.2.1</ip><username>007</username>": "007",
        "<username /><ip>192.0.2.1</ip>": "192.0.2.1",
        '<contributor deleted="deleted" />': "",
    }
    assert_maps(spark, fields.parse_contributor, cases)


def test_format_instant_uses_utc_and_shortest_fractional_seconds(spark):
    texts = [
        f"2013-03-01T10:00:00{fraction}"
        for fraction in ("", ".500", ".001", ".000250", ".100001")
    ]
    texts += ["2013-04-06T14:30:00", "2013-09-29T02:30:00", "1969-12-31T23:59:59.999"]
    cases = {parse_utc(text): f"{text}Z" for text in texts}
    assert_maps(spark, rendering.format_instant, cases, "timestamp")


def test_year_depends_only_on_given_time_zone(spark):
    def extract_years(ts):
        zones = ("UTC", "Pacific/Auckland", "America/Los_Angeles")
        return struct(
            *(instants.revision_year(ts, z) for z in zones), instants.in_year(ts, 2013)
        )

    cases = {
        parse_utc("2013-12-31T10:59:59.999999"): (2013, 2013, 2013, True),
        parse_utc("2013-12-31T11:00:00"): (2013, 2014, 2013, True),
        parse_utc("2014-01-01T00:00:00"): (2014, 2014, 2013, False),
        parse_utc("1969-12-31T23:59:59.5"): (1969, 1970, 1969, False),
    }
    assert_maps(spark, extract_years, cases, "timestamp")


def test_revision_lists(spark):
    late = parse_utc("2014-01-01T00:00:00")
    early = parse_utc("2013-12-31T23:59:59")
    history = [(1, "b", late), (2, None, early), (3, "b", early), (4, "", early)]

    def evaluate(function):
        return apply(spark, function, [history, []], f"array<{schemas.REVISION}>")

    assert evaluate(lists.revision_count) == [4, 0]
    assert evaluate(lists.contributors) == [("b", "", "b", ""), ()]
    assert evaluate(lists.distinct_contributor_count) == [2, 0]
    assert evaluate(lists.revision_years) == [(2014, 2013, 2013, 2013), ()]
    assert evaluate(lists.created_at) == [late, None]
    assert evaluate(lists.main_contributor) == [("", 2), (None, 0)]
    assert evaluate(lists.contributor_revision_pairs)[0][1] == ("", history[1])
    assert evaluate(lists.has_revisions) == [True, False]
    assert evaluate(lambda revisions: lists.has_revision_in_year(revisions, 2014)) == [
        True,
        False,
    ]
    assert evaluate(lambda revisions: lists.has_revision_in_year(revisions, 2012)) == [
        False,
        False,
    ]
    in_tokyo = evaluate(
        lambda revisions: lists.has_revision_in_year(revisions, 2013, "Asia/Tokyo")
    )
    assert in_tokyo == [False, False]
