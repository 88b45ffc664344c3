"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import time

import pyarrow as pa

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillwatch.llm import queries
from tillwatch.llm.identifiers import RULE_KINDS, find_identifiers
from tillwatch.llm.personal_data import redact_personal_data, with_personal_data
from tillwatch.llm.plain_words import build_prefilter, sieve_slots, filter_word_mentions


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    weighted_digits = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii_values(spark, texts, **kwargs):
    detected_df = with_personal_data(
        create_documents_df(spark, list(enumerate(texts))), **kwargs
    )
    return {
        text[span["start"] : span["end"]]: span["kind"]
        for text, spans in collect_tuples(detected_df, "text", "spans")
        for span in spans
    }


def test_rules_match_reference_regexes():
    rng = random.Random(0)
    fragments = [*"@@..--+ ()_é😀", "a", "ab.cd", "1", "25", "256", "007", "10.0.0.1"]
    fragments += ["4111 1111 1111 1111"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert [
            span for span in find_identifiers(text) if span[0] in RULE_KINDS
        ] == reference_spans(text), text


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("1", "1 ", "a", "a.", "a@", "+1", "1."):
        find_identifiers(fragment * 100_000 + "x @")
    assert time.process_time() - start_time < 10


def test_query_matches_reference_regexes(spark, shop_dir):
    texts = dict(
        collect_tuples(queries.read_corpus_table(spark, shop_dir), "doc_id", "text")
    )
    rows = collect_tuples(queries.personal_data_spans(spark, shop_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = reference_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in RULE_KINDS
        ]
        assert digest == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and spans.startswith(serialized_spans)


def test_bootstraps_new_identifiers_from_seeds_via_context_patterns(spark):
    usernames = [f"user_{'7' * length}" for length in range(1, 25)]
    texts = [
        *(f"reach me: person{i}@mail.invalid" for i in range(400)),
        *(f"reach me: {username}" for username in usernames),
        *(f"signed by {username}" for username in [*usernames, "x.9.quill"]),
        *(f"built on 2024-05-{day}" for day in range(10, 30)),
        *["built on person1@mail.invalid"] * 200,
    ]
    first_generation = detect_pii_values(spark, texts, generations=1)
    assert {
        value for value, kind in first_generation.items() if kind != "email"
    } == set(usernames)
    assert detect_pii_values(spark, texts).items() - first_generation.items() == {
        ("x.9.quill", "identifier")
    }


def test_known_values_and_credentials_are_used_as_seeds(spark):
    badge_ids = [f"B-{number}" for number in range(70_001, 70_008)]
    known_rows = [
        *(("badge", badge_id) for badge_id in badge_ids[:6]),
        (None, "2024-01-01"),
    ]
    texts = [f"{generate_text(badge_id, 3)} {badge_id}" for badge_id in badge_ids]
    texts += ["Password = 'kite4711' 2024-01-01"]
    detected = detect_pii_values(
        spark, texts, known=spark.createDataFrame(known_rows, ["kind", "value"])
    )
    assert detected == {**dict.fromkeys(badge_ids, "identifier"), "kite4711": "secret"}


def test_plain_words_are_used_as_seeds_and_discovered_in_trusted_contexts(spark):
    # These usernames, passwords and PINs are synthetic test data.
    usernames = [f"quill{letter}" for letter in "abcdefg"]
    texts = [
        *(f'password = "kite47{i:02}"' for i in range(10)),
        *('password = "correcthorse"', 'PASSWORD = "4711"'),
        *(f"login: {username}" for username in usernames),
        *(f"ask p{i}@mail.invalid" for i in range(6)),
        *(f"ask {word}" for word in ("user_77", "me", "us", "why", "again")),
    ]
    known_df = spark.createDataFrame(
        [("user", username) for username in usernames[:6]], ["kind", "value"]
    )
    detected = detect_pii_values(spark, texts, known=known_df.coalesce(1))
    discovered = {value for value, kind in detected.items() if kind == "identifier"}
    assert discovered == {"correcthorse", "4711", *usernames, "user_77"}


def test_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    match_all_filter = ~build_prefilter([])
    fragments = [*"  \n.-_:é²İΣ😀日\u0301", "Ab", "12", "x" * 50, " " * 47]
    texts = pa.array(["", *("".join(rng.choices(fragments, k=12)) for _ in range(40))])
    for text_index, mentions in enumerate(
        filter_word_mentions(match_all_filter, texts)
    ):
        for mention in mentions:
            for slot in sieve_slots(pa.array(mention[-1])).to_pylist():
                assert (
                    mention
                    in list(filter_word_mentions(build_prefilter([slot]), texts))[
                        text_index
                    ]
                )
    assert list(filter_word_mentions(match_all_filter, texts[:1])) == [[]]


def test_redaction_changes_only_pii_spans_and_preserves_edge_case_rows(spark):
    redacted_by_text = {
        "😀 ada@shop.invalid, 10.0.0.1.": "😀 [EMAIL], [IP].",
        "call +4111111111111111 or +1 (555) 010-9999": "call +[CARD] or [PHONE]",
        "4111111111111111@shop.invalid!": "[CARD]!",
        **{f"reach me: p{i}@mail.invalid": "reach me: [EMAIL]" for i in range(6)},
        "10.0.0.2 reach me: user_77": "[IP] reach me: [IDENTIFIER]",
    }
    pii_rows = [(doc_id, text) for text in redacted_by_text for doc_id in (1, 1, None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + pii_rows)
    )
    expected_df = create_documents_df(
        spark,
        make_edge_case_rows()
        + [(doc_id, redacted_by_text[text]) for doc_id, text in pii_rows],
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert rows_equal_unordered(
        collect_tuples(redacted_df),
        collect_tuples(with_conflicting_columns(expected_df)),
    )
