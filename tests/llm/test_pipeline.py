import re

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from pixflock.bounded import create_small_dataframe
from pixflock.storage import write_scratch_table
from tests.llm.corpora import (
    collect_multiset,
    documents,
    replace_words,
    edge_case_rows,
    make_text,
)
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_toxicity import INSULTS, make_document


@pytest.fixture
def tables(spark, tmp_path):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 300)] + [
        (None, None)
    ]
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_corpus_with_edge_cases(spark, tables, no_broadcasts):
    base_rows = [
        (doc_id, make_document(doc_id, INSULTS[0] if doc_id % 4 == 0 else None))
        for doc_id in range(100, 320)
    ]
    # The email address is synthetic.
    injected_rows = [
        (400, f"{make_text(40, 80)}\nSubscribe now"),
        (401, "Subscribe NOW!\nWrite to ann@example.org"),
    ]
    injected_rows.append((402, re.sub(r"((?:\S+ ){9})", "\\1\n", make_text(40, 80))))
    docs = documents(
        spark, edge_case_rows() + base_rows + injected_rows, clashing=True
    ).withColumn("n_chars", length("text"))

    ids_by_stage, stage_input = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input = write_scratch_table(stage(spark, stage_input, tables), name)
        assert stage_input.dtypes == docs.dtypes
        ids_by_stage[name] = {
            row.doc_id for row in stage_input.select("doc_id").collect()
        }
    assert {row[0] for row in collect_multiset(docs, "doc_id")} - ids_by_stage[
        "toxicity"
    ] == set(range(100, 320, 4))
    assert (
        {5, 6, 14}
        <= ids_by_stage["toxicity"] - ids_by_stage["line_dedup"]
        <= {4, 5, 6, 7, 14}
    )
    assert (
        {402}
        <= ids_by_stage["line_dedup"] - ids_by_stage["near_duplicates"]
        <= {4, 402}
    )
    assert (
        ids_by_stage["personal_data"]
        == ids_by_stage["near_duplicates"]
        >= {None, 1, 2, 3, -8, 9}
    )

    final_rows = [tuple(row) for row in stage_input.select("doc_id", "text").collect()]
    assert (401, "Write to <EMAIL>") in final_rows and stage_input.filter(
        "n_chars != length(text)"
    ).isEmpty()
    assert_valid_packing(
        corpus_pipeline.pack(spark, stage_input, tables).collect(), final_rows
    )


def test_line_dedup_removes_lines_that_differ_by_one_word(spark, tables):
    # The lines and their edited copies are synthetic.
    lines = [make_text(seed, 20 + seed) for seed in range(30)]
    edited_lines = [replace_words(line, seed, 1) for seed, line in enumerate(lines)]
    original = "\n".join(lines)
    unique_line = make_text(99, 30)
    docs = documents(
        spark, [(1, original), (2, "\n".join([*edited_lines, unique_line]))]
    )
    assert set(
        collect_multiset(corpus_pipeline.remove_duplicate_lines(spark, docs, tables))
    ) == {(1, original), (2, unique_line)}


def test_empty_corpus_returns_empty_plan(spark, tables, no_docs):
    no_docs.write.parquet(f"{tables}/documents.parquet")
    plan = corpus_pipeline.run(spark, tables)
    assert plan.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert plan.count() == 0


def test_end_to_end_run_packs_exactly_the_retained_documents(spark, tables):
    base_rows = [
        (doc_id, make_document(doc_id, INSULTS[0] if doc_id % 4 == 0 else None))
        for doc_id in range(100, 300)
    ]
    # The email address is synthetic.
    injected_rows = [
        (400, make_text(40, 80)),
        (401, f"{base_rows[1][1]}\nWrite to ann@example.org"),
        (403, None),
    ]
    injected_rows.append((402, re.sub(r"((?:\S+ ){9})", "\\1\n", make_text(40, 80))))
    documents(spark, base_rows + injected_rows).write.parquet(
        f"{tables}/documents.parquet"
    )
    expected_rows = [row for row in base_rows if row[0] % 4] + [
        injected_rows[0],
        (401, "Write to <EMAIL>"),
        (403, None),
    ]
    assert_valid_packing(corpus_pipeline.run(spark, tables).collect(), expected_rows)
