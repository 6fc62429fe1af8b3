"""Pipeline from raw documents to packed training sequences. Each stage is materialized as Parquet for the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.llm.corpus import read_table
from quayhouse.llm.host_quality import filter_by_quality
from quayhouse.llm.line_dedup import remove_duplicate_lines
from quayhouse.llm.mixing import assign_cyclic_weights, mix_sources
from quayhouse.llm.near_duplicates import remove_near_duplicates
from quayhouse.llm.packing import pack_documents
from quayhouse.llm.queries import PACKING_TOKENIZER
from quayhouse.llm.tokens import resolve_tokenizer_path
from quayhouse.scratch import materialize, work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines, and any documents left empty."""
    return remove_duplicate_lines(docs, threshold=0.8)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return remove_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match cyclic source weights of 1, 2, 3, preserving document ids."""
    return mix_sources(docs, assign_cyclic_weights(docs)).whole_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its token ids and position."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data folder and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    with work_folder(spark) as work_dir:
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name, work_dir)
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)
