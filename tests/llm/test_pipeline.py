"""End-to-end pipeline test on injected bad records mixed with edge-case rows. The toxic text is synthetic."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from phreatic.storage.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    reference_encode,
    random_text,
    write_corpus,
)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = [(doc_id, random_text(doc_id, 400)) for doc_id in range(200, 240)]
    toxic = [
        (300 + seed, f"{random_text(300 + seed, 40)} you stupid idiot, worthless scum")
        for seed in range(3)
    ]
    duplicates = [
        (310, clean[0][1].upper().replace("É", "é")),
        (311, clean[1][1] + " end"),
    ]
    overlapping_row = (
        320,
        f"{random_text(320, 200)}\n{' '.join(clean[2][1].split()[:60])}",
    )
    contaminated_row = (330, f"{random_text(330, 200)} {random_text(331, 20)}")
    labels = [(300, 1, None), (200, 0, None), (201, 0, None)]
    data_dir = write_corpus(
        tmp_path, benchmark=[(1, random_text(331, 20))], labels=labels
    )

    rows = [
        *EDGE_CASE_ROWS,
        *clean,
        *toxic,
        *duplicates,
        overlapping_row,
        contaminated_row,
    ]
    non_toxic = [row for row in rows if row not in toxic]
    deduped = [
        row
        for row in dict.fromkeys(non_toxic)
        if row not in duplicates and (row[0] == 1 or (row[1] or "").strip())
    ]
    trimmed_texts = {
        overlapping_row: random_text(320, 200),
        EDGE_CASE_ROWS[8]: random_text(9, 5),
        EDGE_CASE_ROWS[13]: random_text(13, 60_000),
        EDGE_CASE_ROWS[15]: random_text(11, 900),
    }
    substring_deduped = [(row[0], trimmed_texts.get(row, row[1])) for row in deduped]
    decontaminated = [row for row in substring_deduped if row != contaminated_row]

    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for (name, run_stage), expected in zip(
        STAGES, (non_toxic, deduped, substring_deduped, decontaminated)
    ):
        output_df = stage(run_stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        expected_rows = [
            (doc_id, text, None if text is None else len(text), "kept")
            for doc_id, text in expected
        ]
        assert_same_rows(
            output_df.select("doc_id", "text", "n_chars", "kept"), expected_rows
        )
        docs_df = output_df

    pieces_df = STAGES[-1][1](spark, docs_df, data_dir)
    assert pieces_df.agg(F.sum("length")).first()[0] == sum(
        map(len, reference_encode(text for _, text in decontaminated))
    )
