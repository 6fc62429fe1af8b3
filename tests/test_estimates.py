"""Validate approximate aggregates against exact results, and models against simple baselines on holdout data."""

import bisect
import math
import os
import statistics
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayhouse.learning.charge_codes import suggest_charge_codes
from quayhouse.learning.forecasts import predict_days_to_pay, predict_late_arrival
from quayhouse.profiling.elements import approx_element_cardinality
from quayhouse.reports.receivables import approx_distinct_debtors
from quayhouse.reports.transport import approx_transit_quantiles
from tests.brute_force.contents import element_cardinality
from tests.brute_force.terms import DataFolder, calendar, group_by
from tests.compare import assert_rows_equal
from tests.made_up import write_data_folder

CUTOFF_DATE_KEY = 20250101


@pytest.fixture(scope="module")
def history():
    """Return a dataset with enough historical rows to train the models."""
    return DataFolder(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(params=["hostile", "history"])
def data(request):
    return request.getfixturevalue(request.param)


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def iter_route_legs(data):
    for legs in data.under("fact_transport_legs", "shipment_key").values():
        yield from {
            leg.leg_order: leg
            for leg in [leg for leg in legs if leg.doc_source == "CSL"] or legs
        }.values()


def days(first, last):
    return (
        (calendar(last) - calendar(first)).days
        if calendar(first) and calendar(last)
        else None
    )


def rewrite_table(folder, table, transform):
    existing = pq.read_table(f"{folder}/{table}.parquet")
    pq.write_table(
        pa.Table.from_pylist(transform(existing.to_pylist()), existing.schema),
        f"{folder}/{table}.parquet",
    )


def test_distinct_debtors(spark, data):
    dated_lines = [
        line for line in data.fact_charge_lines if calendar(line.sell_date_key)
    ]
    groups = group_by(
        dated_lines,
        lambda line: (data.code(line.company_key), line.sell_date_key // 100),
    )
    groups |= group_by(dated_lines, lambda line: (data.code(line.company_key), 0))
    rows = approx_distinct_debtors(spark, data.location).collect()
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, len(lines)) for key, lines in groups.items()]
    )
    for row in rows:
        assert close(
            row.debtors, len({line.debtor_org_key for line in groups[row[:2]]} - {None})
        )
        assert close(
            row.invoices, len({line.posted_number for line in groups[row[:2]]} - {None})
        )


def test_transit_quantiles(spark, data):
    get_country = {
        row.code_key: data.code(row.country_key) for row in data.dim_codes
    }.get
    groups = {}
    for leg in iter_route_legs(data):
        transit_days = days(leg.act_departure_date_key, leg.act_arrival_date_key)
        if transit_days is not None and transit_days >= 0:
            lane = get_country(leg.loading_port_key), get_country(
                leg.discharge_port_key
            )
            groups.setdefault(
                (*lane, leg.transport_mode and leg.transport_mode.lower()), []
            ).append(transit_days)
    rows = approx_transit_quantiles(spark, data.location).collect()
    assert_rows_equal(
        [row[:4] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(1, math.floor((quantile - 0.01) * row.legs))
            max_rank = math.ceil((quantile + 0.01) * row.legs)
            assert estimate in sorted(groups[row[:3]])[min_rank - 1 : max_rank]


@pytest.mark.parametrize("name", ["hostile", "sample"])
def test_element_cardinality(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = sorted(approx_element_cardinality(spark, folder.location).collect())
    exact_rows = sorted(element_cardinality(folder))
    assert_rows_equal([row[:4] for row in rows], [row[:4] for row in exact_rows])
    assert all(close(row[4], exact_row[4]) for row, exact_row in zip(rows, exact_rows))


def area_under_curve(labeled_scores):
    on_time, late = (
        sorted(score for label, score in labeled_scores if label is target)
        for target in (False, True)
    )
    rank_sum = sum(
        bisect.bisect_left(on_time, score) + bisect.bisect_right(on_time, score)
        for score in late
    )
    return rank_sum / (2 * len(late) * len(on_time))


def test_late_arrival_auc_meets_carrier_late_rate_baseline(spark, data):
    def was_late(leg):
        delay = days(leg.est_arrival_date_key, leg.act_arrival_date_key)
        return None if delay is None else delay > 0

    legs = [leg for leg in iter_route_legs(data) if calendar(leg.est_arrival_date_key)]
    train_legs = [
        leg
        for leg in legs
        if leg.est_arrival_date_key < CUTOFF_DATE_KEY and was_late(leg) is not None
    ]
    holdout_legs = [leg for leg in legs if leg.est_arrival_date_key >= CUTOFF_DATE_KEY]
    rows = predict_late_arrival(spark, data.location).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(leg.leg_key, was_late(leg)) for leg in holdout_legs],
    )
    assert all(0 <= row.late_probability <= 1 for row in rows)
    if len(train_legs) >= 1000:
        legs_by_carrier = group_by(train_legs, lambda leg: leg.carrier_org_key) | {
            None: train_legs
        }
        late_rates = {
            carrier: statistics.mean(map(was_late, group))
            for carrier, group in legs_by_carrier.items()
        }
        baseline = [
            (was_late(leg), late_rates.get(leg.carrier_org_key, late_rates[None]))
            for leg in holdout_legs
        ]
        assert area_under_curve([row[1:] for row in rows]) >= area_under_curve(baseline)


def test_days_to_pay_mae_meets_terms_plus_mean_delay_baseline(spark, data):
    def get_days_to_pay(invoice):
        lines = data.under("fact_charge_lines", "invoice_key").get(
            invoice.invoice_number, []
        )
        paid_date_key = max(
            (line.paid_date_key for line in lines if calendar(line.paid_date_key)),
            default=None,
        )
        return days(invoice.transaction_date_key, paid_date_key)

    def get_delays(invoices):
        return [
            get_days_to_pay(inv) - (inv.term_days or 0)
            for inv in invoices
            if get_days_to_pay(inv) is not None
        ]

    valid_invoices = [
        inv
        for inv in data.fact_invoices
        if not inv.is_cancelled and calendar(inv.transaction_date_key)
    ]
    splits = group_by(
        valid_invoices, lambda invoice: invoice.transaction_date_key >= CUTOFF_DATE_KEY
    )
    rows = predict_days_to_pay(spark, data.location).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(inv.invoice_number, get_days_to_pay(inv)) for inv in splits[True]],
    )
    assert all(math.isfinite(row.predicted_days) for row in rows)
    if len(get_delays(splits[False])) >= 500:
        mean_delay = statistics.mean(get_delays(splits[False]))
        errors = [
            abs(row.predicted_days - row.actual_days)
            for row in rows
            if row.actual_days is not None
        ]
        assert statistics.mean(errors) <= statistics.mean(
            abs(delay - mean_delay) for delay in get_delays(splits[True])
        )


def test_charge_code_accuracy_meets_mode_per_description_baseline(spark, data):
    def normalize_description(line):
        return " ".join((line.description or "").lower().split())

    def get_most_common_code(lines):
        return min(
            Counter(line.charge_code for line in lines).items(),
            key=lambda pair: (-pair[1], pair[0]),
        )[0]

    def is_training_row(line):
        return bool(
            (line.charge_code or "").strip()
            and calendar(line.sell_date_key)
            and line.sell_date_key < CUTOFF_DATE_KEY
        )

    splits = group_by(
        filter(normalize_description, data.fact_charge_lines), is_training_row
    )
    rows = suggest_charge_codes(spark, data.location).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(line.charge_line_key, line.charge_code) for line in splits[False]],
    )
    assert {row.suggested_code for row in rows} <= {
        line.charge_code for line in splits[True]
    }
    code_lookup = {
        key: get_most_common_code(group)
        for key, group in group_by(splits[True], normalize_description).items()
    }
    default_code = get_most_common_code(splits[True])
    baseline = sum(
        code_lookup.get(normalize_description(line), default_code) == line.charge_code
        for line in splits[False]
    )
    assert sum(row.suggested_code == row.charge_code for row in rows) >= baseline


def test_unseen_description_is_classified_by_tokens(spark, tmp_path):
    train_examples = [("Ocean freight", "FRT")] * 3 + [
        ("Customs fee", "CUS"),
        ("Document fee", "DOC"),
    ]
    holdout_examples = [
        (" OCEAN\u00a0 freight", None),
        ("Late customs fee", "FRT"),
        ("???", None),
        (" ", None),
    ]
    lines = [
        {
            "charge_line_key": key,
            "description": text,
            "charge_code": code,
            "sell_date_key": 20240101 if key < 5 else None,
        }
        for key, (text, code) in enumerate(train_examples + holdout_examples)
    ]
    rewrite_table(
        write_data_folder(tmp_path, files=0),
        "fact_charge_lines",
        lambda existing_rows: lines,
    )
    assert_rows_equal(
        suggest_charge_codes(spark, str(tmp_path)),
        [(5, None, "FRT"), (6, "FRT", "CUS"), (7, None, "FRT")],
    )
    assert {
        row.suggested_code
        for row in suggest_charge_codes(
            spark, str(tmp_path), cut_off=20000101
        ).collect()
    } == {None}


def test_late_arrival_has_no_target_leakage(spark, tmp_path):
    def mask_holdout_labels(legs):
        return [
            (
                leg | {"act_arrival_date_key": None}
                if (leg["est_arrival_date_key"] or 0) >= CUTOFF_DATE_KEY
                else leg
            )
            for leg in legs
        ]

    folder = write_data_folder(tmp_path, files=0)
    original_predictions = (
        predict_late_arrival(spark, folder).drop("was_late").collect()
    )
    rewrite_table(folder, "fact_transport_legs", mask_holdout_labels)
    assert_rows_equal(
        predict_late_arrival(spark, folder).drop("was_late"), original_predictions
    )


@pytest.mark.parametrize("forecast", [predict_late_arrival, predict_days_to_pay])
def test_forecast_is_finite_without_training_data(spark, hostile, forecast):
    rows = forecast(spark, hostile.location, cut_off=20000101).collect()
    assert rows and all(math.isfinite(row[2]) for row in rows)


def test_days_to_pay_has_no_target_leakage(spark, sample, tmp_path):
    cutoff = 20250301
    holdout_keys = {
        row.invoice_key
        for row in sample.fact_invoices
        if (row.transaction_date_key or 0) >= cutoff
    }
    lines = pq.read_table(f"{sample.location}/fact_charge_lines.parquet")
    modified = [
        row | {"paid_date_key": 20300101} if row["invoice_key"] in holdout_keys else row
        for row in lines.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(modified, lines.schema),
        tmp_path / "fact_charge_lines.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample.location}/fact_invoices.parquet"),
        tmp_path / "fact_invoices.parquet",
    )

    folders = sample.location, str(tmp_path)
    before, after = (
        sorted(predict_days_to_pay(spark, folder, cutoff).collect())
        for folder in folders
    )
    assert [row.actual_days for row in after] != [row.actual_days for row in before]
    assert [row.predicted_days for row in after] == pytest.approx(
        [row.predicted_days for row in before]
    )
