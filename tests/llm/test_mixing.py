import random
from collections import Counter
from fractions import Fraction

import pytest

from quayhouse.llm.mixing import apportion, assign_cyclic_weights, mix_sources
from quayhouse.llm.queries import source_mix
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    sample_folder,
    read_sample_rows,
    split_words,
)


def compute_targets(rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name))
        )
    }
    capped_sources = set()
    while True:
        remaining_words = source_sizes.total() - sum(
            3 * source_sizes[source] for source in capped_sources
        )
        words_per_weight = Fraction(
            remaining_words,
            sum(
                weight
                for source, weight in weights.items()
                if source not in capped_sources
            ),
        )
        sources_over_cap = {
            source
            for source in source_sizes
            if weights[source] * words_per_weight > 3 * source_sizes[source]
        }
        if sources_over_cap <= capped_sources:
            return {
                source: float(min(weights[source] * words_per_weight, 3 * size))
                for source, size in source_sizes.items()
            }, source_sizes
        capped_sources |= sources_over_cap


def assert_matches_target_mix(results, input_rows):
    targets, source_sizes = compute_targets(input_rows)
    assert Counter((row.doc_id, row.size, row.source) for row in results) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in input_rows
    )
    assert all(
        row.target == pytest.approx(targets[row.source])
        and row.source_size == source_sizes[row.source]
        for row in results
    )
    assert all(0 <= row.taken <= 3 * row.size for row in results)
    for source, target in targets.items():
        source_rows = [row for row in results if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)
        assert sum(row.size and row.taken % row.size > 0 for row in source_rows) <= 4


def make_skewed_rows():
    rng = random.Random(6)
    sources = (
        ["hot"] * 200
        + ["Z"] * 60
        + ["é"] * 22
        + ["a"] * 2
        + ["😀"] * 40
        + ["\uffff"] * 9
    )
    rows = [
        (doc_id, generate_text(rng, rng.choice([1, 30, 200])), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (900, generate_text(rng, 20_000), "hot"),
        (901, "", "blank"),
        *make_edge_case_rows(),
    ]


def test_mix_approximates_source_targets_with_equal_sized_blocks(spark):
    rows = make_skewed_rows()
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df), shard_blocks=100)
    assert_matches_target_mix(mix.documents().collect(), rows)

    blocks = mix.spans.groupBy("shard", "source", "block").sum("words").collect()
    assert Counter(row[:2] for row in blocks) == {
        row[:2]: row.blocks for row in mix.quotas.collect()
    }
    assert (
        max(Counter(row.source for row in blocks if row[3] != mix.block_words).values())
        == 1
    )
    assert [count for _, count in sorted(Counter(row.shard for row in blocks).items())][
        :-1
    ] == [100] * (len(blocks) // 100)

    whole_docs_df = mix.whole_documents(docs_df)
    copy_counts = Counter(row[:3] for row in whole_docs_df.collect())
    assert whole_docs_df.columns == docs_df.columns and all(
        count <= 3 * rows.count(row) for row, count in copy_counts.items()
    )
    assert all(
        copy_counts[row] == 3 * rows.count(row)
        for row in rows
        if row[2] in ("a", "odd") and split_words(row[1])
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("Z", 0.5), ("Z", 1.0), ("a", None), ("gone", 9.0)],
        "source STRING, weight DOUBLE",
    )

    def collect_sampled_rows(num_partitions, seed):
        mix = mix_sources(
            documents(spark, make_skewed_rows(), num_partitions),
            weights_df,
            total_words=6000,
            seed=seed,
        )
        return sorted(
            mix.documents()
            .where("taken > 0")
            .select("source", "doc_id", "taken")
            .collect()
        )

    baseline = collect_sampled_rows(1, 7)
    assert baseline == collect_sampled_rows(5, 7) != collect_sampled_rows(1, 8)
    assert {row.source for row in baseline} == {"hot", "Z"} and sum(
        row.taken for row in baseline
    ) == 6000


def test_quotas_match_sequential_sainte_lague_apportionment(spark):
    targets = {
        "a": 5300.0,
        "b": 2400.0,
        "c": 2400.0,
        "d": 940.0,
        "e": 60.0,
        None: 800.0,
    }
    rows = [(source, target, False, 10**6) for source, target in targets.items()]
    sources_df = spark.createDataFrame(
        rows, "source STRING, target DOUBLE, exhausted BOOLEAN, supply BIGINT"
    )
    block_counts, expected = Counter(), Counter()
    for block_index in range(119):
        selected_source = max(
            targets, key=lambda source: targets[source] / (2 * block_counts[source] + 1)
        )
        block_counts[selected_source] += 1
        expected[block_index // 7, selected_source] += 1
    assert {
        row[:2]: row.blocks for row in apportion(sources_df, 100, 7).collect()
    } == expected


def test_sample_corpus_mix_matches_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_matches_target_mix(source_mix(spark, sample_folder()).collect(), rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_samples_no_words(spark, rows):
    docs_df = documents(spark, rows)
    results = mix_sources(docs_df, assign_cyclic_weights(docs_df)).documents().collect()
    assert [(row.target, row.taken) for row in results] == [(0, 0)] * len(rows)
