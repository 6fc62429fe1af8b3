import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayhouse.llm import near_duplicates, queries, tiles
from quayhouse.llm.minhash import MinHash, iter_shingle_sets
from quayhouse.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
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

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_duplicates_brute_force(rows, shingle_words):
    def build_shingle_set(text):
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        return {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets, groups = [build_shingle_set(row[1]) for row in rows], list(
        range(len(rows))
    )
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and groups[i] != groups[j]
                and 180 * len(left & right) >= 80 * (len(left) + len(right))
            ):
                groups = [
                    groups[j] if group == groups[i] else group for group in groups
                ]
    ids_by_group = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def make_near_duplicate_rows():
    """Build a large group near the similarity threshold, a transitive chain with dissimilar ends, exact duplicates and short texts."""
    rng = random.Random(9)
    base_text = generate_text(rng, 120)
    chain_text = generate_text(rng, 150)
    duplicate_text = generate_text(rng, 30)
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(1, 7)) for _ in range(150)
    ]
    for _ in range(40):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 2))
    texts += [duplicate_text] * 100 + [
        duplicate_text.replace("a", "A").replace(" ", "\t\n"),
        duplicate_text.upper(),
    ]
    texts += [generate_text(rng, 60) for _ in range(40)] + [
        "a b",
        "A  b",
        "b a",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    rng.shuffle(texts)
    return [(doc_id, text, "s") for doc_id, text in enumerate(texts)] + [
        (None, duplicate_text, "s"),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("tiny_blocks", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, tiny_blocks):
    if tiny_blocks:
        monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 8)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    results = find_near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), shingle_words=4
    ).collect()
    assert Counter(row[:4] for row in results) == find_duplicates_brute_force(
        make_near_duplicate_rows(), 4
    )


def test_sample_corpus_groups_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert Counter(
        map(tuple, queries.near_duplicates(spark, sample_folder()).collect())
    ) == find_duplicates_brute_force(rows, 4)


def test_large_near_duplicate_group_takes_linear_work_with_bounded_tile_size(
    spark, monkeypatch
):
    rng = random.Random(10)
    tile_sizes = []
    original_link_tiles = tiles._link_tiles

    def link_tiles_spy(tiled_df, *args):
        tile_sizes.append(
            [row["count"] for row in tiled_df.groupBy("tile").count().collect()]
        )
        return original_link_tiles(tiled_df, *args)

    monkeypatch.setattr(tiles, "_link_tiles", link_tiles_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 100)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 40_000)
    base_text = generate_text(rng, 200)
    rows = [
        (doc_id, f"{apply_random_edits(rng, base_text, 1)} {doc_id}", "s")
        for doc_id in range(3000)
    ]
    assert find_near_duplicate_groups(documents(spark, rows)).where("kept").count() == 1
    assert max(map(max, tile_sizes)) < 200 and sum(map(sum, tile_sizes)) < 40 * len(
        rows
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_minhash_estimate_is_unbiased_with_expected_standard_error(bits):
    rng = np.random.default_rng(11)
    minhash = MinHash(bits=bits)
    for intersection_size in (0, 100, 160):
        shingle_hashes = rng.integers(0, 2**64, (300, 200), np.uint64)
        set_size = 100 + intersection_size // 2
        left, right = (
            minhash.signatures(minhash.minima(list(subset)))
            for subset in (shingle_hashes[:, :set_size], shingle_hashes[:, -set_size:])
        )
        estimates = minhash.similarity(left, right)
        assert left.shape == (300, -(-160 * bits // 64))
        assert estimates.mean() == pytest.approx(intersection_size / 200, abs=0.015)
        assert estimates.std() == pytest.approx(
            minhash.standard_error(intersection_size / 200), rel=0.2
        )


def test_long_texts_are_shingled_without_truncation():
    text = " ".join(map(str, range(200_000)))
    assert [
        len(shingles)
        for shingles in iter_shingle_sets(
            pa.array(["skipped", text, None, f" {text}\n"]).slice(1), 5
        )
    ] == [199_996, 0, 199_996]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(12), 100)
    rows = [
        (7, text, "s"),
        (3, f"{text} more", "t"),
        (3, f"{text} more", "u"),
        (None, text, "s"),
        (8, None, "s"),
        (9, None, "s"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row[:3] for row in deduplicated_df.collect()
    ) == [rows[1], *rows[4:]]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
