"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

from lesionlake.llm.personal_data import find_personal_data, redact_personal_data
from lesionlake.llm.queries import personal_data_report
from tests.llm.texts import (
    assert_columns_preserved,
    assert_no_python_udfs,
    documents,
    sorted_rows,
    make_text,
    with_edge_case_rows,
    make_word,
)
from tests.tables import index_by_key, read_table_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_identifier_spans_match_reference_patterns(spark, capsys):
    parts = [
        *"@@..--  +(_a\n\U0001f600é",
        "b.c",
        "x@y.z",
        "0",
        "1.2",
        "255",
        "256",
        "007",
    ]
    parts += ["4111 1111 1111 1111", "+49 30"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(1500)]
    rows = with_edge_case_rows(
        ["a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.0.00.255", *texts]
    )
    detections = find_personal_data(documents(spark, rows))
    assert_no_python_udfs(detections, capsys)
    actual = [
        (doc_id, [(s.kind, s.start, s.end) for s in spans if s.kind != "term"])
        for doc_id, spans in detections.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert {
        kind for _, spans in actual for kind, _, _ in spans
    } == REFERENCE_PATTERNS.keys()


def test_generalises_or_redacts_quasi_identifiers_and_keeps_common_terms(spark):
    background = [
        f"please write to the market nested here at the end {make_text(n, 20, 30)}"
        for n in range(300)
    ]
    redactions = {
        "Please write to Marbleton Zyxa q@h.example": "Please write to mar* [REDACTED] [EMAIL]",
        f"Q@h.example, the zyxa marbleton{' to' * 40} Zyxa!": f"[EMAIL], the [REDACTED] mar*{' to' * 40} [REDACTED]!",
        "Onlyonce 10.0.0.1": "[REDACTED] [IP]",
        "\ufeff\U0001f600 +1 4111111111118\ufeff": "\ufeff\U0001f600 [PHONE]\ufeff",
        "end 4111-1111-1111-1111": "end [CARD]",
        "nested u1.2.3.4@h.example here": "nested [EMAIL] here",
    }
    rows = with_edge_case_rows(
        [*redactions, "Onlyonce 10.0.0.1", "a zyxa without any address", *background]
    )
    docs = documents(spark, rows)
    redacted = redact_personal_data(docs)
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert sorted_rows(redacted.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )
    assert_columns_preserved(redacted, docs)


def test_name_next_to_email_in_single_text_is_masked_regardless_of_duplicates(spark):
    unique = "write to Quillfeather quillfeather@h.example"
    duplicated = "write to Marbleton m@h.example"
    redactions = {
        unique: "write to [REDACTED] [EMAIL]",
        duplicated: "write to mar* [EMAIL]",
    }
    rows = list(
        enumerate(
            [
                unique,
                *[duplicated] * 50,
                *(f"write to the market {make_text(n, 20, 30)}" for n in range(300)),
            ]
        )
    )
    redacted = redact_personal_data(documents(spark, rows)).select("doc_id", "text")
    assert dict(redacted.collect()) == {
        doc_id: redactions.get(text, text) for doc_id, text in rows
    }


def test_one_nearby_cooccurrence_triggers_document_wide_counting_and_redaction(spark):
    gap = " to" * 40
    redactions = {
        "Zyxa q@h.example": "[REDACTED] [EMAIL]",
        **{
            f"Zyxa{gap * n} q@h.example": f"[REDACTED]{gap * n} [EMAIL]"
            for n in range(1, 9)
        },
        "Wobry 10.0.0.1 to w@h.example": "[REDACTED] [IP] to [EMAIL]",
        **{
            f"Wobry{gap * n} w@h.example": f"[REDACTED]{gap * n} [EMAIL]"
            for n in range(1, 9)
        },
        "Zyxa to 10.0.0.2": "Zyxa to [IP]",
    }
    rows = list(
        enumerate(
            [
                *redactions,
                "to Zyxa",
                *(f"to {make_text(n, 20, 30)}" for n in range(300)),
            ]
        )
    )
    redacted = redact_personal_data(documents(spark, rows)).select("doc_id", "text")
    assert dict(redacted.collect()) == {
        doc_id: redactions.get(text, text) for doc_id, text in rows
    }


def test_redaction_handles_long_runs_and_thousands_of_spans(spark):
    runs = "a" * 300_000 + " " + "7" * 100_000 + " and " + "1 " * 50_000
    ip_listing = "".join(
        f"É{make_word(n)} 10.0.{n // 256}.{n % 256}," for n in range(20_000)
    )
    rows = [
        (0, runs + "x@y" + ".z" * 50_000),
        (1, ip_listing),
        (2, f"{ip_listing} again"),
        *[(3, "other")] * 300,
    ]
    rows += [
        (4, runs)
    ] * 3  # The runs also occur without the email address, so they are not quasi-identifiers.
    redacted = dict(
        redact_personal_data(documents(spark, rows)).select("doc_id", "text").collect()
    )
    masked = "[REDACTED] [IP]," * 20_000
    assert redacted == {
        0: runs + "[EMAIL]",
        1: masked,
        2: f"{masked} again",
        3: "other",
        4: runs,
    }


def test_detects_injected_names_at_any_distance_and_ignores_rare_words(spark):
    def make_page(n: int) -> str:
        sentences = (make_text(10 * n + k, 12, 10**7).capitalize() for k in range(8))
        return ". ".join(sentences)

    templates = [
        "{name}\n{page}. write to {address}",
        "{page}. see Dr. {name} about it. {page}. {address}",
    ]
    templates += [
        "{page}. {name} is at {address}",
        "{address}. {page}, says {name} here.",
    ]
    records = [
        {
            "name": f"Zy{make_word(n)}",
            "page": make_page(n),
            "address": f"a{n}@h.example",
        }
        for n in range(100)
    ]
    texts = [templates[n % 4].format(**record) for n, record in enumerate(records)]
    texts += [f"{text} again" for text in texts[:20]]
    rows = list(
        enumerate([*texts, *(f"{make_page(n)}. see Dr. Who" for n in range(100, 400))])
    )
    detections = find_personal_data(documents(spark, rows)).collect()
    terms = {
        doc_id: [rows[doc_id][1][s.start : s.end] for s in spans if s.kind == "term"]
        for doc_id, spans in detections
    }
    assert terms == {
        doc_id: [f"Zy{make_word(doc_id % 100)}"] * (doc_id < len(texts))
        for doc_id, _ in rows
    }


def test_quasi_identifiers_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for _ in range(150):
        topic = rng.randrange(60)
        words = [
            rng.choice([str] * 12 + [str.title])(
                make_word(100 + 3 * topic + rng.randrange(5))
            )
            for _ in range(6)
        ]
        addresses = [
            f"10.0.0.{topic + offset}"
            for offset in rng.sample(range(3), rng.randrange(3))
        ]
        texts += [["start", *words, *addresses]] * rng.choice([1, 1, 1, 4])

    def get_min_neighbour(text: list[str], term: str, offset: int) -> str:
        terms = ["", *(token.lower() for token in text if token.isalpha()), ""]
        return min(terms[i + offset] for i, word in enumerate(terms) if word == term)

    def is_quasi_identifier(term: str, entity: str) -> bool:
        with_term = [text for text in texts if term in map(str.lower, text)]
        with_both = [text for text in with_term if entity in text]
        prior = sum(entity in text for text in texts) / len(texts)
        is_name = any(term.title() in text for text in with_both)
        has_varied_context = all(
            len({get_min_neighbour(text, term, offset) for text in with_both}) > 1
            for offset in (-1, 1)
        )
        smoothing = 0.25 if is_name else 1.0
        posterior = (len(with_both) + smoothing * prior) / (len(with_term) + smoothing)
        return (is_name or has_varied_context) and math.log(
            posterior / prior
        ) / -math.log(prior) > 0.9

    expected = [
        [
            word
            for word in text[1:7]
            if any(is_quasi_identifier(word.lower(), entity) for entity in text[7:])
        ]
        for text in texts
    ]
    rows = list(enumerate(map(" ".join, texts)))
    detections = sorted(find_personal_data(documents(spark, rows)).collect())
    assert [
        [rows[doc_id][1][s.start : s.end] for s in spans if s.kind == "term"]
        for doc_id, spans in detections
    ] == expected
    assert 20 < sum(map(len, expected)) < 2 * len(texts)


def test_personal_data_report_counts_and_hashes_identifier_spans(spark, small_dir):
    report = index_by_key(personal_data_report(spark, small_dir), "doc_id")
    for document in read_table_rows(small_dir, "documents"):
        row, spans = report.pop(document["doc_id"]), reference_spans(document["text"])
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(serialised.encode()).hexdigest()
        assert (
            row["spans"].startswith(serialised)
            and row["spans"].count("term:") == row["n_terms"]
        )
        assert all(
            row[f"n_{kind}"] == serialised.count(f"{kind}:")
            for kind in REFERENCE_PATTERNS
        )
    assert not report
