"""Compare reports and quality checks on stored tables with their reference SQL, run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

import quayhouse
from quayhouse.catalog import JOBS
from tests.compare import assert_rows_equal

SQL_FILES = {
    path.stem: path for path in sorted(Path(quayhouse.__file__).parent.rglob("*.sql"))
}


def run_in_duckdb(dataset, sql):
    connection = duckdb.connect()
    for table_path in Path(dataset.location).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'")
    return connection.sql(sql).fetchall()


@pytest.mark.parametrize("data", ["hostile", "sample"])
@pytest.mark.parametrize("name", SQL_FILES)
def test_report_matches_reference_sql(spark, request, name, data):
    dataset = request.getfixturevalue(data)
    expected = run_in_duckdb(dataset, SQL_FILES[name].read_text())
    # No charge in the hostile dataset is billed by the roll-forward's end date.
    assert expected or (data, name) == ("hostile", "receivables_roll_forward")
    assert_rows_equal(JOBS[name](spark, dataset.location), expected)
