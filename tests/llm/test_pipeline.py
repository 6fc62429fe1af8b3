import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def run_stages(spark, docs_df, output_dir):
    """Run each stage, round-trip its output through Parquet, and return the rows keyed by stage name."""
    input_columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(output_dir)).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(21)
    clean_texts = {doc_id: generate_text(rng, 80) for doc_id in range(120)}
    passage = generate_text(rng, 60)
    words = clean_texts[2].split(" ")
    dirty_texts = {
        200: "buy now " * 40,
        201: clean_texts[1],
        202: f"{generate_text(rng, 30)}\n{passage}",
        203: f"{apply_random_edits(rng, passage, 2)}\n{generate_text(rng, 30)}",
        204: "\n".join(
            " ".join(words[start : start + 20]) for start in range(0, 80, 20)
        ),
    }
    rows = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (clean_texts | dirty_texts).items()
    ] + make_edge_case_rows()
    stage_outputs = run_stages(spark, documents(spark, rows), tmp_path)
    texts_by_stage = {
        name: {row.doc_id: row.text for row in stage_outputs[name]}
        for name in list(stage_outputs)[:-1]
    }

    assert all(
        clean_texts.items() <= texts_by_stage[name].items()
        for name in ("quality_rules", "line_dedup", "near_dedup")
    )
    assert [
        sorted(dirty_texts.keys() - texts_by_stage[name])
        for name in list(texts_by_stage)[:3]
    ] == [[200], [200, 201], [200, 201, 204]]
    assert (
        texts_by_stage["line_dedup"][202] == dirty_texts[202]
        and texts_by_stage["line_dedup"][203] == dirty_texts[203].split("\n")[1]
    )

    word_counts = Counter(
        row.source for row in stage_outputs["mixing"] for _ in split_words(row.text)
    )
    assert {row[:3] for row in stage_outputs["mixing"]} <= {
        row[:3] for row in stage_outputs["near_dedup"]
    }
    assert [
        word_counts["b"] / word_counts["a"],
        word_counts["c"] / word_counts["a"],
    ] == pytest.approx([2, 3], rel=0.1)
    assert Counter(
        row.doc_id for row in stage_outputs["packing"] if row.start == 0
    ) == Counter(row.doc_id for row in stage_outputs["mixing"])


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    documents(spark, [(1, None, None), (2, "too short", "s")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )
