"""Check that every deterministic job exactly matches its pure Python reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayhouse.catalog import JOBS
from tests.brute_force import contents, dimensions, facts, loads, reports
from tests.compare import assert_rows_equal

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for name in JOBS
    for module in (contents, dimensions, facts, loads, reports)
    if hasattr(module, name)
}

SAMPLE_DATA_JOBS = [
    "invoiced_by_country_quarter",
    "refresh_sub_shipment_legs",
    "organization_clusters",
    "arrival_slippage",
]

EMPTY_INPUT_JOBS = [
    "load_range",
    "bulk_load_invoices",
    "scan_xml_folders",
    "assign_surrogate_keys",
    "infer_document_schemas",
    "feed_completeness",
    "organization_clusters",
    "port_connections",
    "stream_open_receivables",
]

CASES = [
    *(("hostile", name) for name in REFERENCE_IMPLEMENTATIONS),
    *(("sample", name) for name in SAMPLE_DATA_JOBS),
    *(("empty", name) for name in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases' rows. Jobs run concurrently, as one small job leaves most cores idle."""

    def collect_rows(name, location):
        return JOBS[name](spark, location).collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            collect_rows, case["name"], request.getfixturevalue(case["data"]).location
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_matches_reference_implementation(request, results, data, name):
    expected = REFERENCE_IMPLEMENTATIONS[name](request.getfixturevalue(data))
    # The hostile dataset has so few parseable dates that no shipment's estimated arrival changes.
    assert (
        expected or data == "empty" or (data, name) == ("hostile", "arrival_slippage")
    )
    assert_rows_equal(results[data, name].result(), expected)
