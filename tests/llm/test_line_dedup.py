import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from quayhouse.llm import line_dedup
from quayhouse.llm.line_dedup import dedup_lines, remove_duplicate_lines
from quayhouse.llm.queries import deduplicated_lines
from quayhouse.operators import joins
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    sample_folder,
    read_sample_rows,
    split_words,
)


def deduplicate_lines_brute_force(rows, threshold=0.8):
    """Map each distinct (doc_id, text) pair to its deduplicated text and the number of lines removed."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            words = frozenset(split_words(line))
            if not words or not any(
                denominator * len(words & other) >= numerator * len(words | other)
                for other in seen
            ):
                kept_lines.append(line)
            seen.add(words)
        results[doc_id, text] = (
            text and "\n".join(kept_lines),
            len(lines) - len(kept_lines),
        )
    return results


def make_similar_line_rows():
    """Return rows mixing small-vocabulary lines, near-duplicates around each threshold and a boilerplate line.

    The boilerplate line makes up about a third of all lines.
    """
    rng = random.Random(7)
    base_lines = [
        generate_text(rng, length) for length in (1, 4, 5, 9, 10, 20, 45, 300)
    ]

    def generate_line():
        small_vocab_line = " ".join(rng.choices("abcdefghijkl", k=rng.randrange(12)))
        return rng.choice(
            [
                small_vocab_line,
                apply_random_edits(rng, rng.choice(base_lines), rng.randrange(6)),
                "share this page",
            ]
        )

    rows = [
        (
            i * 7 % 211,
            "\n".join(generate_line() for _ in range(rng.randrange(1, 9))),
            "s",
        )
        for i in range(211)
    ]
    return [
        *rows,
        (300, "p q r s t\np q r s\nP Q R S\nt\ts r q p p", "s"),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "threshold, broadcast_rows", [(0.8, 0), (0.5, 500_000), (1.0, 500_000)]
)
def test_dedup_lines_matches_brute_force(spark, monkeypatch, threshold, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(line_dedup, "CROWD", 3)
    monkeypatch.setattr(line_dedup, "LEADERS", 2)
    rows = make_similar_line_rows()
    expected = deduplicate_lines_brute_force(rows, threshold)
    actual = (
        dedup_lines(documents(spark, rows), threshold)
        .select("carried.doc_id", "text", "n_removed")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], *expected[row[:2]]) for row in rows
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sketches_have_exact_sizes_and_never_overestimate_symmetric_difference(
    spark, configure, monkeypatch, tmp_path, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    monkeypatch.setattr(line_dedup, "RARE_LEVELS", 12)
    texts = [
        line
        for row in make_similar_line_rows()
        for line in (row[1] or "").split("\n")
        if split_words(line)
    ]
    texts += ["  p  q ", "q\x0b\x0cp\r"]
    lines_df = spark.createDataFrame(
        enumerate(texts), "line_no INT, line STRING"
    ).selectExpr("*", "0 AS doc_key")
    word_rarity = line_dedup._count_words(lines_df, 1024, str(tmp_path))
    sketches = line_dedup._sketch_lines(
        lines_df, word_rarity, line_dedup._JaccardThreshold(4, 5)
    ).collect()
    assert [row.size for row in sketches] == [
        len(set(split_words(texts[row.line_no]))) for row in sketches
    ]
    assert any(row.rare_bits and row.common_bits for row in sketches)
    bitmaps = {
        (frozenset(split_words(texts[row.line_no])), row.rare_bits, row.common_bits)
        for row in sketches
    }
    for (left_words, *left_bits), (right_words, *right_bits) in combinations(
        bitmaps, 2
    ):
        assert sum(
            ((a ^ b) % 2**64).bit_count() for a, b in zip(left_bits, right_bits)
        ) <= len(left_words ^ right_words)


def test_sample_deduplication_matches_brute_force(spark):
    expected = deduplicate_lines_brute_force(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows("documents", "sf0.001")
        ]
    )
    actual = deduplicated_lines(spark, sample_folder("sf0.001")).collect()
    assert {row.doc_id: (row.text, row.n_removed) for row in actual} == {
        key[0]: result for key, result in expected.items()
    }


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(8)
    pair_counts = []
    original_candidates = line_dedup._candidates
    base_line = generate_text(rng, 40)

    def candidates_spy(*args):
        pair_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(line_dedup, "_candidates", candidates_spy)
    rows = [
        (doc_id, f"{apply_random_edits(rng, base_line, 1)} item-{doc_id}", "s")
        for doc_id in range(5000)
    ]
    assert dedup_lines(documents(spark, rows)).where("n_removed = 0").count() == 1
    assert sum(pair_counts) < 20 * len(rows)


def test_preserves_input_columns_and_drops_documents_emptied_by_dedup(spark):
    rows = [
        (1, "a b\nc d", "s"),
        (2, "b a\n\né f", "t"),
        (3, "c d\n", "u"),
        (4, None, "v"),
        (5, "", "w"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "99L AS n_chars")
    deduped_df = remove_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        map(
            tuple,
            deduped_df.select("doc_id", "text", "source", "n_chars", "lines").collect(),
        )
    ) == [
        (1, "a b\nc d", "s", 7, "mine"),
        (2, "\né f", "t", 4, "mine"),
        (4, None, "v", None, "mine"),
        (5, "", "w", 0, "mine"),
    ]


def test_dedup_lines_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
