"""Tests for PII seed detection against reference regexes, and discovery of injected identifiers.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re
from collections import Counter

from revloom.llm import queries
from revloom.llm.personal_data import (
    IDENTIFIER,
    discover_identifiers,
    find_mentions,
    find_personal_data,
    redact_personal_data,
)
from revloom.sources.scratch import snapshot
from tests.llm.corpus import (
    PYTHON_PLAN_MARKERS,
    create_documents_df,
    create_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, measured_work, rows, setting


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def seeds_of(text):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def count_detected_identifiers(detections_df):
    pairs = rows(detections_df.select("text", "spans"))
    return Counter(
        text[i:j] for text, spans in pairs for kind, i, j in spans if kind == IDENTIFIER
    )


def test_seed_detection_matches_reference_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        "a@example.org",
        "192.0.2.1",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "256",
        "000",
    ]
    fragments += ["0000000000000255", "b.c", "😀", "\ufeff", *"@.-+ \n_19x("]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_500)]
    detections = rows(
        find_personal_data(create_documents_df(spark, texts)).select("text", "spans")
    )
    assert Counter(text for text, _ in detections) == Counter(texts)
    for text, spans in detections:
        assert [span for span in spans if span[0] in REFERENCE_PATTERNS] == seeds_of(
            text
        )


def test_long_texts_are_fully_scanned(spark):
    many_emails = " é ".join(f"user{i}@example.org" for i in range(10_000))
    texts = [
        f"{filler * 300_000} ann@example.org" for filler in ("a", "1", "1 ", "a.", "+1")
    ]
    redacted_df = redact_personal_data(
        create_documents_df(spark, [*texts, many_emails])
    )
    expected = [
        re.sub(r"\b\w{1,9}@example.org", "[EMAIL]", text)
        for text in [*texts, many_emails]
    ]
    assert [
        text for _, text in sorted(rows(redacted_df.select("doc_id", "text")))
    ] == expected


def test_discovered_identifiers_bootstrap_new_patterns(spark, at_scale):
    handles = [f"@handle_{i}" for i in range(12)]
    unseen = ["MB-20931", "@late_comer"]
    texts = [
        f"{prose(5, i)} reach me at u{i}@example.org {prose(3, i)}" for i in range(90)
    ]
    texts += [f"{prose(5, 1)} Reach me at {handle}" for handle in handles]
    texts += [f"signed by {name}" for name in handles + unseen]
    # These contexts match seeds too rarely, or match too few distinct seeds, to be trusted.
    negatives = [f"see item SKU-{1000 + i}" for i in range(30)] + ["write to room-101"]
    negatives += [f"see item u{i}@example.org" for i in range(4)] + [
        "write to a@example.org"
    ] * 60
    docs_df = create_documents_df(spark, [*texts, *negatives, "elsewhere, MB-20931."])

    assert count_detected_identifiers(find_personal_data(docs_df)) == Counter(
        [*handles * 2, *unseen, "MB-20931"]
    )
    discovered_df = discover_identifiers(find_mentions(docs_df)).filter("step > 0")
    step_by_value = dict(rows(discovered_df.select("value", "step")))
    assert step_by_value == dict.fromkeys(handles, 1) | {
        "@late_comer": 2,
        "MB-20931": 3,
    }


def test_known_identifiers_serve_as_seeds(spark):
    patient_ids = [f"PN-{7000 + i}" for i in range(10)]
    docs_df = create_documents_df(
        spark, [f"patient number {value} was seen" for value in patient_ids]
    )
    known_df = create_df(
        spark, [(value,) for value in [None, *patient_ids[:8]]], "value string"
    )
    assert count_detected_identifiers(
        find_personal_data(docs_df, known=known_df)
    ) == Counter(patient_ids)


def test_labelled_values_are_seeds_and_bootstrap_new_contexts(spark):
    keys = [f"k3y-{i:04}" for i in range(10)]
    texts = [f'{prose(4, 1)} ACCESS_TOKEN = "{key}"' for key in keys[:4]]
    texts += [f"Password:{key}" for key in keys[4:8]] + [
        f"log in with {key}" for key in keys
    ]
    texts += ["the token A-1234 has no label", "gettoken = B-1234", "password: unknown"]
    texts += [f"width = {i}00-px" for i in range(10)]
    assert count_detected_identifiers(
        find_personal_data(create_documents_df(spark, texts))
    ) == Counter(keys[:8] + keys)


def test_redacts_edge_case_rows(spark):
    cases = {
        None: None,
        "": "",
        "version 4.0 of 1999, and 300.1.1.1": "version 4.0 of 1999, and 300.1.1.1",
        "\ufeff😀 ann@example.org\ufeff, 192.0.2.1!": "\ufeff😀 [EMAIL]\ufeff, [IP]!",
        "4111-1111-1111-1111@example.org or +1 (555) 010-0199": "[EMAIL] or [PHONE]",
    }
    ids = [None, 1, 1] * len(cases)
    docs_df = with_conflicting_columns(create_documents_df(spark, [*cases] * 3, ids))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text, "mine") for doc_id, text in zip(ids, [*cases.values()] * 3)
    ]
    assert to_row_multiset(redacted_df.select("doc_id", "text", "spans")) == Counter(
        expected
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    with measured_work(spark) as metrics:
        results = queries.personal_data_spans(spark, sample_dir).collect()
    assert not metrics.ran(*PYTHON_PLAN_MARKERS)
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        seeds = seeds_of(texts[row.doc_id])
        seed_spans = [":".join(map(str, seed)) for seed in seeds]
        kinds = [seed[0] for seed in seeds]
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == list(
            map(kinds.count, REFERENCE_PATTERNS)
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(seed_spans).encode()).hexdigest()
        )
        secrets = re.finditer(r'(?i)token = "(\w+)"', texts[row.doc_id])
        secret_spans = {
            f"{IDENTIFIER}:{s.start(1)}:{s.end(1)}"
            for s in secrets
            if not seeds_of(s[1])
        }
        assert {*seed_spans, *secret_spans} <= set(row.spans.split(","))
        assert row.n_identifier <= texts[row.doc_id].count("=")


def test_texts_without_pii_candidates_are_not_shuffled(spark):
    clean_texts = [None, "", *(prose(20, seed) for seed in range(200))]
    docs_df = create_documents_df(
        spark, [*clean_texts, "write to ann@example.org", "only 3 words"]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        redacted_df = redact_personal_data(snapshot(docs_df, "docs").rows).select(
            "text"
        )
        with measured_work(spark) as metrics:
            assert to_row_multiset(redacted_df) == Counter(
                zip([*clean_texts, "write to [EMAIL]", "only 3 words"])
            )
    assert metrics.rows_shuffled == 3
