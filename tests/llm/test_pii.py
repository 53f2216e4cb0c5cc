"""Tests for PII detection: base spans against reference regexes, and the model on unseen sentences.

All addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re

from millrace.llm.pii import redact, with_pii_spans
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.pii_model import calibrate_thresholds, fit_span_model
from millrace.llm.queries import personal_data_spans
from millrace.sources.tables import load_table
from tests.llm.corpora import edge_case_documents
from tests.support import assert_rows, get_physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def base_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda s: s[1],
    )


def test_base_spans_match_regular_expressions(corpus, span_model):
    rng = random.Random(0)
    numbers = [
        "1.2",
        "255",
        "256",
        "0012",
        "10.0.0.1",
        "+1 (555) 010-",
        "4111 1111 1111 1111",
    ]
    fragments = [*"ab_%😀é@.+-() \n0", "x@y.z", *numbers]
    rows = [
        *edge_case_documents(),
        *[(i, "".join(rng.choices(fragments, k=40))) for i in range(400)],
    ]
    actual = with_pii_spans(corpus(rows), span_model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(tuple, row.base_spans)) == base_spans(row.text)
        assert [span for span in row.spans if span in row.base_spans] == row.base_spans
    assert {span.kind for row in actual for span in row.base_spans} == set(PATTERNS)


def test_model_detects_pii_from_format_and_context(corpus, span_model):
    expected = {
        "You can phone us at 5550104477 until noon.": "You can phone us at <PHONE> until noon.",
        "Ring (555) 010-4477 tomorrow": "Ring <PHONE> tomorrow",
        "Their SSN is 900-12-3456.": "Their SSN is <NATIONAL_ID>.",
        "Alex was born 1984-03-15 in town": "Alex was born <BIRTH_DATE> in town",
        "Pay to DE00 1234 5678 9012 3456 78 soon": "Pay to <IBAN> soon",
        "mail alex [at] example [dot] com please": "mail <EMAIL> please",
        "set password=0a1b2c3d4e5f6a7b8c first": "set password=<SECRET> first",
        "from 2001:db8:85a3::7334 came": "from <IP> came",
    }
    non_pii_texts = [
        "Your order 5550104477 has left.",
        "The law passed on 1984-03-15 in town",
        "Fixed in commit 0a1b2c3d4e5f6a7b8c9d0a1b2c3d4e5f6a7b8c9d",
        "About 1 250 000 people live there.",
        "Warning: something happened at 12:30:45",
    ]
    expected |= dict(zip(non_pii_texts, non_pii_texts))
    redacted_df = redact(corpus(list(enumerate(expected))), span_model)
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    corpus, span_model
):
    redactions = {
        "😀 a@b.c﻿ é 10.0.0.1": "😀 <EMAIL>﻿ é <IP>",
        "to x@10.0.0.1.example now": "to <EMAIL> now",
        "a@b.c, " * 5000: "<EMAIL>, " * 5000,
        "7" * 100_000
        + " "
        + "a." * 100_000
        + " a@b.c": "7" * 100_000
        + " "
        + "a." * 100_000
        + " <EMAIL>",
    }
    docs_df = corpus([*edge_case_documents(), *enumerate(redactions)])
    redacted_df = redact(docs_df, span_model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [*edge_case_documents(), *enumerate(redactions.values())],
    )


def test_calibrated_thresholds_meet_target_precision(table):
    margins = [(4.0, 1), (3.0, 1), (2.0, 0), (1.0, 1), (0.0, 0), (-1.0, 0)]
    rows = [*[("phone", *row) for row in margins], ("iban", 1.0, 1), ("ip", 1.0, 0)]
    scored_df = table(rows, "kind string, margin double, label int")
    assert calibrate_thresholds(scored_df, 0.9) == {"phone": 2.5, "iban": 0.0}
    assert calibrate_thresholds(scored_df, 0.7) == {"phone": 0.5, "iban": 0.0}


def test_empty_tables(spark, corpus):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, per_template=0))
    assert redact(corpus([]), untrained_model).collect() == []
    assert (
        redact(corpus([(1, "a@b.c or (555) 010-4477")]), untrained_model).first().text
        == "<EMAIL> or (555) 010-4477"
    )


def test_query_reports_base_spans_without_flagging_plain_prose(spark, training_dir):
    spans_df = personal_data_spans(spark, training_dir)
    assert "Python" not in get_physical_plan(
        spans_df
    ) and "Arrow" not in get_physical_plan(spans_df)
    for row in spans_df.join(
        load_table(spark, training_dir, "documents"), "doc_id"
    ).collect():
        spans = base_spans(row.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert re.search("[0-9@]", row.text) or row.spans == ""
