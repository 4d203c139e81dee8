import math
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pixflock.bounded import create_small_dataframe
from pixflock.llm import arrays, queries
from pixflock.llm.toxicity import (
    LEAST_EVIDENCE,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    make_text,
    with_conflicting_columns,
)

# Synthetic test data: nonsense words are used in place of real insults.
INSULTS = ["zzgrob", "qwumpf", "xjällt"]


def make_document(seed, insult=None):
    sentences = [
        make_text(100 * seed + i, 9).capitalize() + "." for i in range(3 + seed % 9)
    ]
    if insult:
        sentences.insert(
            random.Random(seed).randrange(len(sentences)),
            f"Dü {insult} {make_text(-seed, 4)}!",
        )
    return " ".join(sentences)


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (i, make_document(i, INSULTS[i % 3] if i % 5 == 0 else None))
        for i in range(100, 500)
    ]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (9, 0),
        (10, 0),
        (100, 1),
        (100, 0),
        (101, None),
        (999, 1),
    ]
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + edge_case_labels
    )
    return documents(spark, rows + edge_case_rows(), clashing=True), labels_df


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_learns_to_locate_toxic_sentences_from_document_labels(spark, model):
    rows = [
        (i, "😀 İ. " + make_document(i, INSULTS[i % 3].upper() if i % 2 else None))
        for i in range(600, 660)
    ]
    for row in score_toxicity(documents(spark, rows), model).collect():
        assert row.predicted == row.doc_id % 2
        sentences = [
            dict(rows)[row.doc_id][span.start : span.end] for span in row.offending
        ]
        assert (
            sentences
            == [f"Dü {INSULTS[row.doc_id % 3].upper()} {make_text(-row.doc_id, 4)}"]
            * row.predicted
        )


def test_long_document_is_dropped_only_if_it_contains_an_insult(spark, model):
    long_text = "\n".join(make_document(i) for i in range(1000, 1400))
    filtered_df = drop_toxic(
        documents(spark, [(1, long_text), (2, f"{long_text} Dü {INSULTS[0]}")]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_no_false_positive_on_five_million_character_document(spark, model):
    long_text = "\n".join(make_document(i) for i in range(1000, 1100)) * 120
    scored_df = score_toxicity(
        documents(
            spark,
            [(1, long_text), (2, f"{long_text} Dü {INSULTS[0]}! {make_document(1)}")],
        ),
        model,
    )
    clean, toxic = scored_df.orderBy("doc_id").collect()
    assert len(long_text) > 5_000_000 and clean.score < 0.1 and not clean.offending
    assert toxic.predicted and [span.start for span in toxic.offending] == [
        len(long_text) + 1
    ]


def test_scores_and_offending_spans_match_reference_noisy_or(spark):
    weights = {"aa": 1.0, "bb": 2.5, "cc": 4.0, "dd": 6.0}
    bias = -5.25
    rng = random.Random(0)
    terms = (
        arrays.TextBuffer.of(pa.array(list(weights))).words().hashes().view(np.int64)
    )
    texts = [
        "".join(rng.choices([*weights, *["ok"] * 9, ". ", "\n", "! ", *" " * 18], k=i))
        for i in range(200)
    ]
    fixed_model = ToxicityModel(terms, np.array(list(weights.values())), bias)
    for row in score_toxicity(
        documents(spark, list(enumerate(texts))), fixed_model
    ).collect():
        sentences = re.finditer(r"\w(?:[\w ]*\w)?", texts[row.doc_id])
        logits = {
            match.span(): bias
            + sum(weights.get(word, 0) for word in set(match[0].split()))
            for match in sentences
        }
        probs = {span: 1 / (1 + math.exp(-logit)) for span, logit in logits.items()}
        evidence_probs = [prob for prob in probs.values() if prob >= LEAST_EVIDENCE]
        leak_prob = max(
            [
                1 / (1 + math.exp(-bias)),
                *(prob for prob in probs.values() if prob < LEAST_EVIDENCE),
            ]
        )
        expected_score = (
            1 - math.prod(1 - prob for prob in [leak_prob, *evidence_probs])
            if probs
            else 0
        )
        span_threshold = min(0.5, max(probs.values())) if expected_score >= 0.7 else 0.5
        assert row.score == pytest.approx(expected_score)
        assert [span[:2] for span in row.offending] == [
            span for span, prob in probs.items() if prob >= span_threshold
        ]


def test_duplicated_toxic_document_does_not_make_its_benign_words_toxic(spark):
    duplicated_text = make_document(7, INSULTS[0])
    rows = [
        (
            i,
            (
                duplicated_text
                if i < 30
                else make_document(i, INSULTS[0] if i % 5 == 0 else None)
            ),
        )
        for i in range(400)
    ]
    labels_df = labels(
        spark, [(doc_id, int(INSULTS[0] in text)) for doc_id, text in rows]
    )
    fitted_model = fit_toxicity(documents(spark, rows), labels_df)
    filtered_df = drop_toxic(
        documents(spark, [(1, make_document(7)), (2, duplicated_text)]), fitted_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_edge_case_rows_are_scored_and_retained(odd_docs, no_docs, model):
    scored_rows = score_toxicity(odd_docs, model).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score < 0.7 for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (1, 2, 3)} == {0}
    assert collect_multiset(drop_toxic(odd_docs, model)) == collect_multiset(odd_docs)
    assert score_toxicity(no_docs, model).count() == 0


def test_bounded_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    first, second = (
        fit_toxicity(docs_df.repartition(n), labels_df, sample_per_class=60)
        for n in (1, 5)
    )
    assert (
        first.terms.size
        and first.terms.tolist() == second.terms.tolist()
        and first.bias == second.bias
    )


@pytest.mark.parametrize("known", [[], [(4, 0), (5, 0)], [(4, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, odd_docs, known):
    scored_df = score_toxicity(odd_docs, fit_toxicity(odd_docs, labels(spark, known)))
    assert collect_multiset(scored_df, "predicted") == {(0,): len(edge_case_rows())}


def test_query_is_accurate_on_held_out_labels(spark, data_dir, given_rows):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    holdout = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(scored_rows) == len(given_rows)
    assert holdout.count((1, 1)) >= 0.7 * sum(
        toxic for toxic, _ in holdout
    ) and holdout.count((0, 1)) <= 0.01 * len(holdout)
    assert queries.read_training_labels(spark, data_dir).count() == len(
        true_labels
    ) - len(holdout)
