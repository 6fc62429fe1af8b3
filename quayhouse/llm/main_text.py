"""Extract the main text of web pages by classifying their text blocks on shallow features.

The features follow Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010): the word count
and link density of a block and its neighbours. The decision tree also receives features derived from the markup.
"""

import re
from collections.abc import Iterator, Sequence
from importlib import resources

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quayhouse.llm.corpus import bind, pack_columns
from quayhouse.llm.html_blocks import Block, extract_text_blocks

_OWN_FEATURES = Block._fields[1:]

# SQL for each feature of the `block` at index `i` of `blocks`. A missing neighbour has 0 words and link density 1.
FEATURES = {name: f"double(block.{name})" for name in _OWN_FEATURES} | {
    f"{side}_{name}": f"double(coalesce(get(blocks, i {offset}).{name}, {default}))"
    for side, offset in (("previous", "- 1"), ("next", "+ 1"))
    for name, default in (("words", 0), ("link_density", 1))
}

# Prefix that labels a block as main text in the bundled example pages.
_MAIN_TEXT_MARKER = "¶"

_ARROW_TYPES = {str: pa.string(), int: pa.int32(), float: pa.float64()}
_BLOCK_LIST_TYPE = pa.list_(
    pa.struct(
        [
            (name, _ARROW_TYPES[field_type])
            for name, field_type in Block.__annotations__.items()
        ]
    )
)
_PAGES_PER_BATCH = 256


def _with_blocks(pages: DataFrame, carry: Sequence[str]) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                blocks = pa.array(
                    [extract_text_blocks(html) for html in chunk["html"].to_pylist()],
                    _BLOCK_LIST_TYPE,
                )
                yield pa.record_batch({"carried": chunk["carried"], "blocks": blocks})

    projected = pages.select(
        pack_columns(carry, "carried"),
        F.make_valid_utf8(F.col("html").cast("string")).alias("html"),
    )
    return projected.mapInArrow(
        parse_batches,
        projected.drop("html").schema.add("blocks", from_arrow_type(_BLOCK_LIST_TYPE)),
    )


def extract_page_blocks(
    pages: DataFrame, carry: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return one row per block with its `position`, `text` and `FEATURES`. Add an `is_main` label for training."""
    features = ", ".join(f"{expr} AS {name}" for name, expr in FEATURES.items())
    explode_expr = f"inline(transform(blocks, (block, i) -> struct(i AS position, block.text AS text, {features})))"
    return _with_blocks(pages, carry).selectExpr("carried", explode_expr)


def load_example_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training set: labelled blocks from hand-written pages in common layouts."""
    examples = (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
    )
    pages = pa.table({"html": examples.split("<!DOCTYPE html>")[1:]})
    blocks = extract_page_blocks(
        spark.createDataFrame(pages).coalesce(1).withColumn("page_id", F.crc32("html"))
    )
    return blocks.withColumn("is_main", F.col("text").startswith(_MAIN_TEXT_MARKER))


def train_block_tree(
    labelled_blocks: DataFrame, max_depth: int = 8, max_rows: int = 10_000
) -> str:
    """Fit a decision tree to blocks with `FEATURES` and `is_main`, and return it as a SQL predicate on the features.

    Rows with a null feature or label are dropped. Larger inputs are sampled down to `max_rows` by row hash.
    """
    training_data = labelled_blocks.select(
        *FEATURES, F.col("is_main").cast("double").alias("label")
    ).dropna()
    training_data = (
        training_data.orderBy(F.xxhash64(*training_data.columns))
        .limit(max_rows)
        .toArrow()
    )
    if not len(training_data):
        raise ValueError("There are no labelled blocks to learn from")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    vectors = vectors.transform(
        labelled_blocks.sparkSession.createDataFrame(training_data).coalesce(1)
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, impurity="entropy", seed=0
    )
    lines = iter(classifier.fit(vectors).toDebugString.splitlines()[1:])

    def parse_node() -> str:
        line = next(lines).strip()
        split = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
        if not split:
            return "true" if line == "Predict: 1.0" else "false"
        left = parse_node()
        _ = next(lines)
        right = parse_node()
        return f"if({list(FEATURES)[int(split[1])]} <= {split[2]}D, {left}, {right})"

    return parse_node()


def extract_main_text(
    pages: DataFrame, tree: str | None = None, carry: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract the blocks of each page's full `html` that `tree` classifies as main text.

    The default tree is trained on `load_example_blocks`. Python only parses the markup into blocks; the features
    and the tree run as Spark expressions, with no shuffle. Returns one row per page: the `carried` struct of the
    `carry` columns, `text` (the blocks in page order, one per line), `n_chars`, `n_blocks` and `n_main_blocks`.

    Null or empty pages, and pages without main text, produce an empty string. Malformed HTML is parsed on a
    best-effort basis, with no limit on length or nesting depth. Each row is treated as a page, regardless of the
    names or values of its other columns. Empty input returns no rows.
    """
    tree = tree or train_block_tree(load_example_blocks(pages.sparkSession))
    is_main_expr = re.sub(
        r"\b[a-z_]+\b", lambda match: FEATURES.get(match[0], match[0]), tree
    )
    result_expr = bind(
        """struct(joined AS text, bigint(length(joined)) AS n_chars,
                  size(blocks) AS n_blocks, size(main) AS n_main_blocks)""",
        main=f"filter(blocks, (block, i) -> {is_main_expr})",
        joined=r"array_join(main.text, '\n')",
    )
    return _with_blocks(pages, carry).selectExpr(
        "carried", f"inline(array({result_expr}))"
    )
