"""Tests for PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import regex

from pixflock.llm import queries
from pixflock.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from pixflock.llm.pii_rules import CANDIDATE_KINDS, FAMILY_NAMES, GIVEN_NAMES, SIGNALS
from tests.helpers import get_executed_plan
from tests.llm.corpora import collect_multiset, documents, edge_case_rows, make_text

PII_EXAMPLES = {
    "Write to Dr. Anna Quorvel today": ("name", "Anna Quorvel"),
    "we met Mr. Tobrin Schmidt there": ("name", "Tobrin Schmidt"),
    "use password=hunter2go now": ("secret", "hunter2go"),
    'set token = "3f9a1c77be02d4aa61b0" here': ("secret", "3f9a1c77be02d4aa61b0"),
    "please call (555) 010-0199 soon": ("local_phone", "(555) 010-0199"),
    "the SSN is 123-45-6789.": ("id_number", "123-45-6789"),
    "who lives at 12 Maple Street now": ("address", "12 Maple Street"),
    "Contact Priya Raman about it": ("name", "Priya Raman"),
    "send it to 221B Baker Street please": ("address", "221B Baker Street"),
    "sie zog in die Hauptstraße 12 um": ("address", "Hauptstraße 12"),
    "écrivez au 12 rue de la Paix demain": ("address", "12 rue de la Paix"),
    "está en la Calle Mayor 5, cerca": ("address", "Calle Mayor 5"),
}
NON_PII_EXAMPLES = [
    "Licensed under the Apache License in New York",
    "released on 2024-05-17, version 10.15.7, costs 1234.56",
    "Note: nothing happens at https://example.com/page",
    "invoice 555-12-0000 and Zorbel Quint",
]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (i % 2 + 1), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


def reference_model_spans(text, model):
    for kind in CANDIDATE_KINDS:
        matches = list(regex.finditer(kind.pattern, text))
        gaps = [
            text[a:b]
            for a, b in zip(
                [0, *(m.end() for m in matches)], [*(m.start() for m in matches), None]
            )
        ]
        for match, before, after in zip(matches, gaps, gaps[1:]):
            fields = {"value": match[0], "before": before[-32:], "after": after[:32]}
            fired = [
                signal
                for signal in SIGNALS
                if regex.search(
                    signal.patterns.get(kind.name, "(?!)"), fields[signal.field]
                )
            ]
            names = [kind.name, *(signal.name for signal in fired)] + [
                "unsupported"
            ] * all(signal.vote <= 0 for signal in fired)
            log_odds = (
                sum(map(model.weights.get, names))
                if any(signal.vote for signal in fired)
                else model.base_odds[kind.name]
            )
            value, before, after = (
                regex.findall(r"\p{L}+", field.lower()) for field in fields.values()
            )
            shape_chars = (
                (
                    "a"
                    if c.islower()
                    else "A" if c.isupper() else "9" if c.isdigit() else c
                )
                for c in match[0][:32]
            )
            features = {
                "shape": [re.sub(r"([aA9])\1+", r"\1", "".join(shape_chars))],
                "before": before[-1:],
            }
            features |= {"after": after[:1], "first": value[:1], "last": value[-1:]}
            if " ".join(before[-2:]) in fields["before"].lower():
                features["two_before"] = before[-2:]
            log_odds += sum(
                model.traits.get(f"{kind.name}/{name}={' '.join(words)}", 0)
                for name, words in features.items()
            )
            if 1 / (1 + np.exp(-log_odds)) >= 0.6:
                yield kind.name, *match.span()


def make_synthetic_sentence(seed, gazetteer_fraction):
    """Return a sentence and its PII, if any. Only ``gazetteer_fraction`` of the names come from a gazetteer."""
    rng = random.Random(seed)
    word1, word2 = make_text(seed, 2, vocabulary=10**9).title().split()
    gazetteer_name = (
        f"{rng.choice(GIVEN_NAMES.split())} {rng.choice(FAMILY_NAMES.split())}"
    )
    name = gazetteer_name if rng.random() < gazetteer_fraction else f"{word1} {word2}"
    house_no = rng.randint(1, 300)
    addresses = [
        f"{house_no}B {word1} Road",
        f"{word1}straße {house_no}",
        f"{house_no} rue du {word1}",
        f"calle {word1} {house_no}",
    ]
    address = rng.choice(addresses)
    templates, value, kind = rng.choice(
        [
            (
                [
                    "our colleague {} joined today",
                    "we interviewed {} yesterday",
                    "the patient {} rested",
                ],
                name,
                "name",
            ),
            (
                [
                    "deliver it to {} tomorrow",
                    "wir treffen uns: {}",
                    "rendez-vous au {} ce soir",
                ],
                address,
                "address",
            ),
            (
                [
                    "flights to {} were late",
                    "they installed {} twice",
                    "a bottle of {} costs more",
                ],
                f"{word1} {word2}",
                None,
            ),
            (
                ["ranked {} overall", "room for {} cartons"],
                f"{house_no} {word1} {word2}",
                None,
            ),
        ]
    )
    return rng.choice(templates).format(value), [(kind, value)] * bool(kind)


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        documents(
            spark,
            list(enumerate([*PII_EXAMPLES, *NON_PII_EXAMPLES] * 5)) + edge_case_rows(),
            clashing=True,
        )
    )


def test_rule_spans_match_regex_reference(spark, model):
    fragments = (
        "a@b.c _x @ . - + 1 25 256 007 .0 1.2.3.4 4111 4111111111111111 +49 (30) 😀 é \n".split(
            " "
        )
        + [" "] * 3
    )
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.choice([3, 30, 300]))))
        for doc_id in range(100, 400)
    ] + edge_case_rows()
    rows += [(400 + count, "é a@b.cd " * count) for count in (127, 128, 129, 3000)]
    actual = find_personal_data(documents(spark, rows, clashing=True), model).collect()
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.sure_spans))) for row in actual)
        == expected
    )
    assert {span[0] for _, spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_repetitive_input_does_not_overflow_or_hang(spark, model):
    texts = ["1 " * 200_000, "a" * 400_000 + "@", "a@b" + ".c" * 200_000, "7" * 400_000]
    texts += ["Aa " * 30_000, "k=" + "1a" * 200_000]
    actual = find_personal_data(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert {row.doc_id: row.sure_spans for row in actual if row.sure_spans} == {
        2: [("email", 0, 400_003)]
    }


def test_classifier_detects_pii_without_false_positives(spark, model):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    for row in find_personal_data(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        text = texts[row.doc_id]
        actual = [
            (span.kind, text[span.start : span.end]) for span in row.learned_spans
        ]
        assert actual == ([PII_EXAMPLES[text]] if text in PII_EXAMPLES else [])


def test_detects_unseen_names_and_addresses_in_held_out_sentences(spark):
    trained_model = fit_span_model(
        documents(spark, [(i, make_synthetic_sentence(i, 0.5)[0]) for i in range(1200)])
    )
    held_out = [make_synthetic_sentence(seed, 0) for seed in range(5000, 5400)]
    rows = find_personal_data(
        documents(spark, [(i, text) for i, (text, _) in enumerate(held_out)]),
        trained_model,
    ).collect()
    actual = {
        (doc_id, s.kind, held_out[doc_id][0][s.start : s.end])
        for doc_id, _, spans in rows
        for s in spans
    }
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(held_out) for span in spans
    }
    assert len(expected) > 150 and len(actual & expected) >= 0.95 * max(
        len(actual), len(expected)
    )
    for doc_id, _, spans in rows:
        assert list(map(tuple, spans)) == list(
            reference_model_spans(held_out[doc_id][0], trained_model)
        )
    votes_only_model = trained_model._replace(traits={})
    assert not any(
        span[0] == "name"
        for text, _ in held_out
        for span in reference_model_spans(text, votes_only_model)
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    estimated, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimated, true_reliabilities, atol=0.03)


def test_redaction_merges_overlaps_and_preserves_clean_rows(spark, model):
    original = "😀 a@b.org, +1 555 0100 199 and me@10.0.0.1; password=hunter2go"
    redacted = "😀 <EMAIL>, <PHONE> and <EMAIL>; password=<SECRET>"
    docs, expected = (
        documents(spark, [(50, text), *edge_case_rows()], clashing=True)
        for text in (original, redacted)
    )
    assert collect_multiset(redact_personal_data(docs, model)) == collect_multiset(
        expected
    )


def test_empty_input_falls_back_to_priors(no_docs):
    untrained = fit_span_model(no_docs)
    assert (
        set(untrained.reliabilities.values()) == {0.8}
        and find_personal_data(no_docs, untrained).count() == 0
    )


def test_query_returns_all_rule_spans_without_python_udfs(spark, data_dir, given_rows):
    result = queries.personal_data_spans(spark, data_dir)
    texts = dict(given_rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized, kind_counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert "secret" in row.spans or "password=" not in texts[row.doc_id]
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
