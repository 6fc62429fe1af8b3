import random
import re
from collections import Counter

import numpy as np
import pytest

from quayhouse.llm.host_quality import (
    extract_domain,
    fit_prior,
    evaluate_quality_by_host,
    filter_by_quality,
)
from quayhouse.llm.queries import document_quality
from quayhouse.operators import joins
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    sample_folder,
    read_sample_rows,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "é\n", "#\t"], [5, 5, 1, 1], k=rng.randrange(60))
        )
        for _ in range(200)
    ]
    texts += [
        "a " * 6,
        "a " * 100_000,
        generate_text(rng, 100_000),
        f"a b c d e {generate_text(rng, 40)} a b c d e",
    ]
    rows = [
        (doc_id, text, "s") for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows()
    actual = (
        evaluate_quality_by_host(documents(spark, rows))
        .documents.select("carried.doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *compute_metrics(text)) for doc_id, text, _ in rows
    )


def test_sample_metrics_match_brute_force_and_good_documents_are_kept(spark):
    actual = {
        row.doc_id: row for row in document_quality(spark, sample_folder()).collect()
    }
    expected = {
        row["doc_id"]: compute_metrics(row["text"])
        for row in read_sample_rows("documents")
    }
    assert {
        doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for doc_id, row in actual.items()
    } == expected
    good_rows = [
        actual[label["doc_id"]]
        for label in read_sample_rows("labels")
        if label["quality"]
    ]
    assert all(row.kept for row in good_rows if not row.base_failed)
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_fit_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 200, 4000)
    hosts = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    )
    prior = fit_prior(spark.createDataFrame(hosts, "documents BIGINT, failures BIGINT"))
    assert prior.mean == pytest.approx(
        0.2, abs=0.01
    ) and prior.strength == pytest.approx(10, rel=0.1)


@pytest.mark.parametrize("broadcast_rows", [500_000, 4])
def test_drops_large_low_quality_host_but_keeps_small_sample_host(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    hosts = {f"good{i}": (36, 4) for i in range(30)} | {
        "spam": (8, 32),
        "unlucky": (1, 2),
        None: (2, 8),
    }
    texts = [
        (generate_text(rng, 30 if k < n_good else 3), host)
        for host, (n_good, n_bad) in hosts.items()
        for k in range(n_good + n_bad)
    ]
    result = evaluate_quality_by_host(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])
    )
    kept_counts = Counter(row.host for row in result.documents.where("kept").collect())
    assert kept_counts == {
        host: n_good for host, (n_good, _) in hosts.items() if host != "spam"
    }
    rates = dict(result.hosts.select("host", "host_rate").collect())
    assert (
        0.1
        < rates["good0"]
        < result.prior.mean
        < rates["unlucky"]
        < 0.5
        < rates["spam"]
        < 0.8
    )


def test_filter_by_quality_preserves_input_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 10
    )
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_extracts_domain_from_url(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.news.example.com:80",
        "http://m.io",
        "no url",
        None,
    ]
    actual = (
        spark.createDataFrame(zip(urls), "url STRING")
        .select(extract_domain("url"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        "example.org",
        "news.example.com",
        "m.io",
        None,
        None,
    ]
