"""End-to-end CLI tests, from a directory of synthetic XML files to query results."""

import pytest

from quayhouse.cli import main
from quayhouse.warehouse.store import Run, Warehouse
from tests.documents import embedded_shipment_xml, invoice, shipment

FILES = {
    "20250701/AR_1.xml": invoice(
        "N1", "<LocalTotal>10</LocalTotal>" + embedded_shipment_xml("S1")
    ),
    "20250701/CSL1.xml": shipment("S1", "<TotalWeight>5</TotalWeight>"),
    "20250701/CSL2.xml": "",
    "20250703/AR_1.xml": invoice("N1", "<LocalTotal>12.5</LocalTotal>"),
    "20250703/AR_2.xml": invoice("N2", "<DueDate>2025-02-30</DueDate>"),
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns (exit code, stdout lines). WAREHOUSE, INBOX and OUT expand to temp paths."""
    for path, content in FILES.items():
        (tmp_path / "INBOX" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "INBOX" / path).write_text(content)

    def run_command(command, *extra_args):
        args = [
            (
                str(tmp_path / arg)
                if arg.startswith(("WAREHOUSE", "INBOX", "OUT"))
                else arg
            )
            for arg in command.split()
        ]
        return main([*args, *extra_args]), capsys.readouterr().out.splitlines()

    return run_command


def test_init_load_and_query_end_to_end(run):
    assert run("init WAREHOUSE --calendar 2025-01-01 2025-12-31") == (0, [])
    exit_code, lines = run("load WAREHOUSE INBOX --day 20250701 --verbose --summary")
    assert exit_code == 0 and lines[-1] == "Processed 3 files: 2 loaded, 1 quarantined"
    assert {
        "20250701\tAR_1.xml\tfact_shipments\t1\t0",
        "20250701\tCSL1.xml\tfact_shipments\t0\t1",
    } <= set(lines)
    assert "invoices\t1\t0\t0" in lines
    assert run("load WAREHOUSE INBOX --from 20250702 --to 20250705 --only AR")[0] == 0
    assert run("audit WAREHOUSE") == (
        1,
        ["fact_invoices\tforeign_key\tdue_date_key\t1"],
    )
    assert run("compact WAREHOUSE")[0] == 0
    result = run(
        "query WAREHOUSE",
        "SELECT invoice_number, local_total FROM fact_invoices ORDER BY 1",
    )
    assert result == (0, ["invoice_number\tlocal_total", "N1\t12.5000", "N2\t"])
    assert run("run-job WAREHOUSE shipment_billing_status")[1][1:] == [
        "S1\t0\t0.0000\t0\t0.0000\tunbilled"
    ]


def test_job_settings_are_cast_to_type_of_default(run, hostile):
    def get_buckets(setting):
        return {
            line.split("\t")[2]
            for line in run(f"run-job {hostile.location} receivables_aging {setting}")[
                1
            ][1:]
        }

    assert (
        get_buckets("--set as_of=2030-01-01")
        == {"over_90", "unknown"}
        < get_buckets("")
    )
    assert run(f"run-job {hostile.location} receivables_aging --set colour=red") == (
        2,
        [],
    )


def test_lists_jobs_and_describes_table_schemas(run):
    assert {"load_day", "stream_load", "top_debtors"} <= set(run("jobs")[1])
    header, *columns = run("describe")[1]
    assert len({line.split("\t")[0] for line in columns}) == 44
    assert (
        "fact_transport_legs\tloading_port_key\tbigint\tdim_port\tPortOfLoading/Code"
        in columns
    )


def test_xml_stream_resumes_from_checkpoint(run, tmp_path):
    def stream_deliveries():
        assert run(
            "stream WAREHOUSE INBOX OUT --xml --job deliveries --files-per-batch 3"
        ) == (0, [])
        sql = "SELECT file_name, deliveries, distinct_contents, first_folder FROM delivery_log"
        return sorted(
            run("query WAREHOUSE", f"{sql} WHERE first_landed_day > DATE '2020-01-01'")[
                1
            ][1:]
        )

    initial_rows = stream_deliveries()
    assert initial_rows[3:] == ["CSL2.xml\t1\t1\t20250701"]
    assert initial_rows[:3] == [
        "AR_1.xml\t2\t2\t20250701",
        "AR_2.xml\t1\t1\t20250703",
        "CSL1.xml\t1\t1\t20250701",
    ]
    (tmp_path / "INBOX/20250701/AR_2.xml").write_text(
        FILES["20250703/AR_2.xml"], encoding="utf-16"
    )
    assert stream_deliveries() == [
        initial_rows[0],
        "AR_2.xml\t2\t1\t20250701",
        *initial_rows[2:],
    ]


def test_interrupted_range_load_resumes_after_last_commit(
    spark, run, tmp_path, monkeypatch
):
    original_commit = Run.commit
    command = "load WAREHOUSE INBOX --from 20250701 --to 20250703 --days-per-commit 1"

    def failing_commit(pending_run):
        if pending_run.version == 2:
            raise OSError("power cut")
        original_commit(pending_run)

    def query_invoices():
        return run(
            "query WAREHOUSE",
            "SELECT invoice_key, invoice_number, folder FROM fact_invoices ORDER BY 1",
        )[1][1:]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Run, "commit", failing_commit)
        run(command)
    assert query_invoices() == ["1\tN1\t20250701"]
    assert run(command)[1][-1] == "Processed 2 files: 2 loaded, 0 quarantined"
    assert query_invoices() == ["1\tN1\t20250703", "2\tN2\t20250703"]
    assert run(command)[1][-1] == "Processed 0 files: 0 loaded, 0 quarantined"
    assert Warehouse(spark, str(tmp_path / "WAREHOUSE")).latest_version() == 2


@pytest.mark.parametrize(
    ("options", "status"),
    [
        ("--day 20250702", 1),
        ("--from 20250701", 2),
        ("--from 20250703 --to 20250701", 2),
        ("--day 2025-07-01", 2),
        ("", 2),
    ],
)
def test_missing_folder_or_invalid_range_loads_nothing(run, tmp_path, options, status):
    assert run(f"load WAREHOUSE INBOX {options}") == (status, [])
    assert not (tmp_path / "WAREHOUSE").exists()


def test_bulk_load_is_dry_run_without_apply_flag(spark, run, tmp_path):
    assert run("bulk-load WAREHOUSE INBOX")[1][:3] == [
        "action\tcount",
        "duplicate\t1",
        "inserted\t2",
    ]
    assert Warehouse(spark, str(tmp_path / "WAREHOUSE")).latest_version() == 0
    run("bulk-load WAREHOUSE INBOX --apply")
    assert run(
        "query WAREHOUSE", "SELECT sum(local_total) AS total FROM fact_invoices"
    )[1] == ["total", "10.0000"]
    assert run("query WAREHOUSE", "SELECT reason FROM quarantined_files")[1] == [
        "reason",
        "duplicate_number",
    ]


def test_validate_exit_code_reflects_results(run):
    assert run("infer INBOX OUT") == (
        0,
        ["AR: 3 files read, 0 skipped", "CSL: 1 files read, 1 skipped"],
    )
    assert run("validate INBOX OUT/AR.xsd") == (0, ["3 of 3 files passed"])
    exit_code, lines = run("validate INBOX OUT/CSL.xsd --prefix CSL")
    assert (
        exit_code == 1
        and lines[0] == "1 of 2 files passed"
        and lines[1].startswith("20250701/CSL2.xml: ")
    )
    assert run("validate INBOX OUT/AR.xsd --prefix AP_")[0] == 1
    assert run("validate INBOX OUT/none.xsd")[0] == 2
