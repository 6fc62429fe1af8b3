import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from quayhouse.llm.packing import assemble_sequences, pack_documents
from quayhouse.llm.packing_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_packing,
)
from quayhouse.llm.queries import PACKING_TOKENIZER, packed_pieces
from quayhouse.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    sample_folder,
    read_sample_rows,
)
from tests.llm.test_tokens import encode_with_reference


def sequence_lengths(pieces, context_length):
    """Assert that each sequence's pieces are contiguous and fit the context window, then return the sequence lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= context_length
    )
    return list(lengths.values())


def test_integer_partitions_match_brute_force():
    expected = [
        parts[::-1]
        for num_parts in (1, 2, 3)
        for parts in combinations_with_replacement(range(1, 21), num_parts)
        if sum(parts) == 20
    ]
    assert sorted(integer_partitions(20, 3)) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.integers(0, 1000, 12).astype(float)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-5
        and np.abs(gradient[solution > 0]).max() < 1e-5
    )


@pytest.mark.parametrize(
    "window, histogram",
    [
        (
            2048,
            Counter(
                np.random.default_rng(1)
                .lognormal(6.3, 0.9, 30_000)
                .astype(int)
                .clip(1, 2048)
                .tolist()
            ),
        ),
        (2048, {1100: 500}),
        (2048, {1: 5000, 2047: 3}),
        (1001, {length: 3 for length in range(1, 1002)}),
        (1, {1: 4}),
    ],
    ids=range(5),
)
def test_plan_places_every_piece_once_within_padding_limit(window, histogram):
    plan = plan_packing(histogram, window, 3, 0.02)
    placements = sorted(
        (
            run.position + k // run.abreast * run.stride + k % run.abreast * run.length,
            run.length,
            run.first_rank + k,
        )
        for run in plan
        for k in range(run.pieces)
    )
    assert sorted((rank, length) for _, length, rank in placements) == list(
        enumerate(sorted(Counter(histogram).elements()))
    )
    assert all(
        start + length <= next_start
        for (start, length, _), (next_start, *_) in zip(placements, placements[1:])
    )
    assert sum(length for _, length, _ in placements) >= 0.98 * sum(placements[-1][:2])


def test_least_squares_places_most_pieces_of_large_corpus():
    lengths = (
        np.random.default_rng(2).lognormal(6.5, 0.9, 200_000).astype(int) % 2048 + 1
    )
    plan = plan_packing(
        {length: count * 10**6 for length, count in Counter(lengths.tolist()).items()},
        2048,
        3,
        0.02,
    )
    assert (
        sum(run.pieces for run in plan if run.placed_by == "least_squares")
        > 0.9 * 200_000 * 10**6
    )
    assert len(plan) < 20_000


@pytest.mark.parametrize("max_padding", [0.02, 1.0])
def test_packed_sequences_preserve_document_token_ids(spark, max_padding):
    rng = random.Random(15)
    rows = [
        (doc_id, generate_text(rng, rng.choice([3, 9, 11, 70])), "s")
        for doc_id in range(300)
    ] + make_edge_case_rows()
    packed_df = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        64,
        max_padding=max_padding,
    )
    pieces = packed_df.collect()
    expected = zip(
        rows, encode_with_reference(PACKING_TOKENIZER, [row[1] for row in rows])
    )
    assert Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + k, token)
        for piece in pieces
        for k, token in enumerate(np.frombuffer(piece.ids, "<u4"))
    ) == Counter(
        (row[0], len(token_ids), k, token)
        for row, token_ids in expected
        for k, token in enumerate(token_ids)
    )
    assert max_padding < 1 or all(piece.start % 64 == 0 for piece in pieces)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 64).collect()
    }
    assert len(sequences) == len(sequence_lengths(pieces, 64)) and {
        len(token_bytes) for token_bytes in sequences.values()
    } == {256}
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_sample_corpus_is_packed_with_little_padding(spark):
    rows = read_sample_rows("documents", "sf0.001")
    pieces = packed_pieces(spark, sample_folder("sf0.001")).collect()
    tokens_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows),
            encode_with_reference(PACKING_TOKENIZER, [row["text"] for row in rows]),
        )
    )
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.start):
        assert piece.start == packed_counts[piece.doc_id] and piece.doc_tokens == len(
            tokens_by_doc[piece.doc_id]
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]],
                "<u4",
            )
        )
    lengths = sequence_lengths(pieces, 2048)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    } and sum(lengths) > 0.99 * 2048 * (len(lengths) - 1)


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
    ).isEmpty()
