"""Synthetic test documents and the edge-case rows that every operator must handle."""

import os
import random
import re

import pyarrow.parquet as pq

SYLLABLES = "ba ce di fo gu ha jé ki lo mu ña po ré su ti vö".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "carried doc_key draw fingerprint host_key ids kept length line lines matches n_words node offset others rank row "
    "row_id shard size spans start staying target tokens weight words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\n\n",
    "no break em 😀 İß",
    "a\r\nb\r\na\r\n",
    "x" * 50_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` random word substitutions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[generate_text(rng, 1)], [words[index], generate_text(rng, 1)], words[:1]]
        )
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000):
    """Return rows with edge-case texts, null or duplicate IDs and null sources, including one exact duplicate."""
    rng = random.Random(first_id)
    dup_text = generate_text(rng, 30)
    rows = [(first_id + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_text(rng, 25), "odd"),
        (None, generate_text(rng, 26), None),
        (None, None, None),
    ]
    return rows + [
        (-5, dup_text, "odd"),
        (-5, dup_text, "odd"),
        (-5, generate_text(rng, 40), "odd"),
        (2**62, generate_text(rng, 15), None),
    ]


def documents(spark, rows, n_partitions: int = 3):
    """Create a DataFrame from (doc_id, text, source) rows, with extra columns to test name collisions and quoting."""
    df = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, source STRING"
    ).repartition(n_partitions)
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.b`",
    )


def read_sample_rows(table: str, scale: str = "sf0.01"):
    return pq.read_table(
        os.path.join(sample_folder(scale), f"{table}.parquet")
    ).to_pylist()


def sample_folder(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
