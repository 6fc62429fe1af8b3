"""Test that a Python worker holds only one chunk of XML in memory at a time. All documents are synthetic."""

import gc
import weakref

from quayhouse.quality.declarations import Declaration, DeclaredValues
from quayhouse.sources import xml_reader
from quayhouse.sources.documents import read_documents
from quayhouse.sources.forest import Forest
from tests.documents import invoice


def test_validated_files_are_freed_without_cyclic_gc():
    schema = DeclaredValues(
        [Declaration("AR", "root", "TransactionInfo/Number", "text(1)")]
    )
    forest = Forest([invoice("N1").encode()])
    forest_ref = weakref.ref(forest)
    gc.disable()
    try:
        assert len(schema.read(forest, forest.roots).values) == 1
        del forest
        assert forest_ref() is None
    finally:
        gc.enable()


def test_large_partition_is_read_in_bounded_arrow_batches(
    spark, monkeypatch, configure
):
    original_read_batch = xml_reader.read_batch

    def read_batch_with_size_check(contents, schema):
        if contents.get_total_buffer_size() > 5 << 20:
            raise MemoryError("The worker holds more than a slice")
        return original_read_batch(contents, schema)

    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    monkeypatch.setattr(xml_reader, "read_batch", read_batch_with_size_check)
    files_df = spark.range(400, numPartitions=1).selectExpr(
        "'20250701' AS folder",
        "concat('AR_', id, '.xml') AS file_name",
        f"'{invoice('N1', 'x' * 50_000)}' AS content",
    )
    assert read_documents(files_df).count() == 400
