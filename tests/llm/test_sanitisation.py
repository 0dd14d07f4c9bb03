"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from math import log

from riskweave.llm.corpus import read_table
from riskweave.llm.queries import personal_data_spans
from riskweave.llm.sanitisation import DisclosurePolicy, sanitise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    physical_plan,
    random_text,
    table,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitise_texts(spark, texts):
    return sanitise(table(spark, enumerate(texts))).orderBy("doc_id").collect()


def test_sample_pii_spans_match_reference(spark, sample_dir, sample_documents):
    rows = {row.doc_id: row for row in personal_data_spans(spark, sample_dir).collect()}
    assert len(rows) == len(sample_documents)
    for doc_id, text in sample_documents:
        row, spans = rows[doc_id], [
            ":".join(map(str, span)) for span in reference_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == spans
        assert all(
            row[f"n_{kind}"] == ",".join(spans).count(kind)
            for kind in REFERENCE_PII_RULES
        )
        assert spans or row.spans == ""


def test_sample_quasi_identifiers_match_reference(spark, sample_dir, sample_documents):
    postings = defaultdict(set)
    term_spans = defaultdict(set)
    for doc_id, text in sample_documents:
        terms, spans = list(re.finditer(r"[^\W_]+", text)), reference_spans(text)
        for term in terms:
            postings[term[0].lower()].add(doc_id)
        for kind, start, end in spans:
            postings[kind, text[start:end]].add(doc_id)
            for term in terms:
                if not any(
                    span_start <= term.start() < span_end
                    for _, span_start, span_end in spans
                ):
                    pair = (kind, text[start:end]), term[0].lower()
                    term_spans[pair].add((doc_id, *term.span()))
    expected = set()
    for entity, term in term_spans:
        cooccurrences = len(postings[entity] & postings[term])
        information = log(len(sample_documents) / len(postings[entity]))
        if (
            cooccurrences >= 2
            and information + log(cooccurrences / len(postings[term]))
            >= 0.9 * information
        ):
            expected |= term_spans[entity, term]

    result_df = sanitise(
        read_table(spark, sample_dir, "documents"), DisclosurePolicy(min_documents=2)
    )
    spans = result_df.selectExpr("doc_id", "inline(spans)").where("kind = 'term'")
    assert expected and to_multiset(spans, "doc_id", "start", "end") == to_multiset(
        expected
    )


def test_fuzzed_text_pii_spans_match_reference(spark):
    fragments = "a|B|@|.|-|+| |(|)|1|0|25|256|😀|\ufeff|a@b.c|1.2.3.4|0000000000007.|+49 30 12345"
    fragments = [*fragments.split("|"), "4111 1111 1111 1111", "000000"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    for text, row in zip(texts, sanitise_texts(spark, texts), strict=True):
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "term"
        ]
        assert actual == reference_spans(text)
        assert not re.search(REFERENCE_PII_RULES["email"][0], row.text)


def test_quasi_identifiers_are_generalised_or_removed(spark):
    template = (
        "😀 Ask the Quaxley baker of Marlowe at {} today. " + "and " * 30 + "Farside"
    )
    texts = [
        template.format(email) for email in ("ann@x.test", "Ann@X.test", "ANN@x.test")
    ]
    texts += ["Ask the baker of Zennor at bob@x.test today."] * 2
    texts += [
        f"Ask the baker at the market today and of {random_text(n, 3)}"
        for n in range(60)
    ]
    rows = sanitise_texts(spark, texts)
    expected = template.format("[EMAIL]").replace("Quaxley", "[REMOVED]")
    expected = expected.replace("Marlowe", "mar…").replace("Farside", "[REMOVED]")
    assert [row.text for row in rows[:3]] == [expected] * 3
    assert [(span.kind, span.start) for span in rows[0].spans] == [
        *(("term", 10), ("term", 27), ("email", 38), ("term", 176))
    ]
    assert rows[3].text == "Ask the baker of Zennor at [EMAIL] today."
    assert [row.text for row in rows[5:]] == texts[5:]


def test_quasi_identifier_is_redacted_throughout_documents_containing_its_entity(spark):
    padding = " and" * 40
    texts = [f"Quaxley ann@x.test{padding} QUAXLEY"] * 20 + [
        f"ann@x.test{padding} Quaxley"
    ]
    unrelated_texts = ["Quaxley and", f"bob@x.test{padding} Quaxley"]
    rows = sanitise_texts(spark, texts + unrelated_texts + ["and a quarter"] * 400)
    assert [row.text for row in rows[:23]] == [
        *[f"qua… [EMAIL]{padding} qua…"] * 20,
        f"[EMAIL]{padding} qua…",
        "Quaxley and",
        f"[EMAIL]{padding} Quaxley",
    ]


def test_term_cooccurrence_ignores_distance_from_entity(spark):
    padding = " and" * 40
    texts = [f"Quaxley{padding} Zennor ann@x.test"] * 8 + [
        f"Quaxley Zennor{padding} ann@x.test"
    ] * 12
    rows = sanitise_texts(spark, texts + ["and a quarter"] * 400)
    assert [row.text for row in rows] == [
        *[f"qua…{padding} [REMOVED] [EMAIL]"] * 8,
        *[f"qua… [REMOVED]{padding} [EMAIL]"] * 12,
        *["and a quarter"] * 400,
    ]


def test_overlapping_identifiers_are_fully_redacted(spark):
    rows = sanitise_texts(spark, ["x +1.2.3.4 55555 y", "at 10.0.0.1@a.test."])
    assert [row.text for row in rows] == ["x [PHONE] y", "at [EMAIL]."]


def test_handles_long_character_runs_and_many_identifiers(spark):
    rows = sanitise_texts(
        spark, ["a" * 300_000 + " @", "1" * 300_000, "é a@b.test " * 5000]
    )
    assert [len(row.spans) for row in rows] == [0, 0, 5000]
    assert rows[2].text == "é [EMAIL] " * 5000


def test_handles_edge_case_rows_without_python_udfs(spark):
    rows = [*EDGE_CASE_ROWS, (5, "a@b.test"), (5, "a@b.test"), (None, "a@b.test")]
    result_df = sanitise(table(spark, rows))
    expected = [
        (doc_id, (text or "").replace("a@b.test", "[EMAIL]")) for doc_id, text in rows
    ]
    assert to_multiset(result_df, "doc_id", "text") == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    assert sanitise(table(spark, [])).isEmpty()
