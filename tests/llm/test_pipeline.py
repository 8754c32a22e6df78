"""Per-stage and end-to-end tests for the corpus pipeline. The credential in this file is a fake test value."""

import numpy as np
import pytest

import corpus_pipeline
from gazelake.llm import stages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)

CLEAN_ROWS = [(i, generate_text(i, 120 + i)) for i in range(40)]
JUNK_ROWS = [
    (100 + i, generate_text(i, 150).upper().replace(" ", "!!! ")) for i in range(12)
]


def write_labels(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, library_tokenizer, tmp_path
):
    text_before_secret = generate_text(300, 140) + " password="
    rows = [
        *CLEAN_ROWS,
        *JUNK_ROWS,
        (200, CLEAN_ROWS[0][1]),
        (201, apply_random_edits(CLEAN_ROWS[1][1], 0, 1)),
        (202, text_before_secret + "madeup123"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(
        spark,
        tmp_path,
        [(doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_ROWS[::2] + JUNK_ROWS[::2]],
    )

    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    expected = dict(CLEAN_ROWS[1:]) | {
        200: CLEAN_ROWS[0][1],
        202: text_before_secret + "[REDACTED]",
    }
    assert {
        doc_id: library_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (stages.drop_low_quality, []),
        (stages.drop_exact_copies, [900, 906, None, None, -5]),
        (stages.drop_near_copies, [904, 2**62]),
        (stages.mask_secrets, []),
    ],
)
def test_cleaning_stages_handle_edge_cases(spark, tmp_path, rows, stage, dropped):
    write_labels(spark, tmp_path, [])
    cleaned_df = stage(spark, documents(spark, rows), str(tmp_path))
    assert cleaned_df.dtypes == documents(spark, [], clashing=False).dtypes
    assert to_multiset(cleaned_df.select("doc_id")) == to_multiset(
        row[:1] for row in rows
    ) - to_multiset((doc_id,) for doc_id in dropped)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packing_stage_handles_edge_cases(spark, tmp_path, rows):
    pieces_df = stages.pack_sequences(spark, documents(spark, rows), str(tmp_path))
    assert to_multiset(pieces_df.where("start = 0").select("doc_id")) == to_multiset(
        row[:1] for row in rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_end_to_end(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(spark, tmp_path, [])
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_ids = [901, 902, 903, 905, 906, 907, 908, 2**62] if rows else []
    assert (
        sorted(row.doc_id for row in pieces_df.where("start = 0").collect())
        == expected_ids
    )
