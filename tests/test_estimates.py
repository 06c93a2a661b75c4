"""Validate approximate results against exact counts, and models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from billsieve.models import anomaly, risk, sku_coder
from billsieve.queries.reconciliation_sql import ELIGIBLE_INVOICES
from billsieve.schemas import INVOICE_GROUP_KEY
from billsieve.storage import materialize
from tests.helpers import AS_OF, assert_rows_equal, make_invoice_lines, collect_rows


@pytest.fixture
def sample(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(params=["sample", "odd_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent_skus(reported: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {sku for sku, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in reported
    }
    for sku, estimate, reported_total in reported:
        assert reported_total == total
        assert exact_counts[sku] >= 0.0015 * total
        assert abs(estimate - exact_counts[sku]) <= 0.0005 * total


def area_under_roc(labelled_scores: list[tuple[int, float]]) -> float:
    negative_scores = sorted(score for label, score in labelled_scores if not label)
    negatives_outranked = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for label, score in labelled_scores
        if label
    ]
    return sum(negatives_outranked) / len(negatives_outranked) / len(negative_scores)


def test_risk_model_is_deterministic_and_reloadable(odd, tmp_path):
    labelled_df = materialize(
        risk.with_labels(
            risk.features(odd.invoice_lines), odd.invoice_lines, odd.po_receipts, AS_OF
        )
    )
    model = risk.train(labelled_df, str(tmp_path / "first"))
    risk.train(labelled_df.repartition(5), str(tmp_path / "second"))
    unlabelled_df = labelled_df.drop("label")
    scored_df = risk.score(risk.load(str(tmp_path / "second")), unlabelled_df)
    assert scored_df.columns == [*INVOICE_GROUP_KEY, "score"]
    assert_rows_equal(scored_df, collect_rows(risk.score(model, unlabelled_df)))


def test_sku_coder_matches_description_variants_and_abstains_on_unknown_items(
    spark, tmp_path
):
    catalogue = {
        "A": "Norvik adjustable stapler, 2XL green",
        "B": "Norvik adjustable ladder, 2XL green",
    }
    sku_coder.train(
        make_invoice_lines(
            spark, *({"sku": s, "description": d} for s, d in catalogue.items())
        ),
        str(tmp_path / "m"),
    )
    expected = {
        "NORVI ADJUS STAPL 2XL GREEN": "A",
        "adjustable  ladder 2XL green Norvik": "B",
        "Norvik stapler 2XL green": "A",
        "Norvik adjustable ladder, 2": "B",
        "freight charge": None,
        "": None,
    }
    input_df = make_invoice_lines(
        spark, *({"description": description} for description in [*expected, None])
    )
    predictions_df = sku_coder.predict(
        sku_coder.load(spark, str(tmp_path / "m")), input_df
    )
    assert_rows_equal(
        predictions_df.select("description", "predicted_sku"), expected.items()
    )


def test_anomaly_model_flags_injected_anomalies_in_held_out_files(spark, tmp_path):
    rng = random.Random(1)

    def make_normal_lines(filename: str) -> list[dict]:
        header = {
            "filename": filename,
            "invoice_date": date(2020, 1, rng.randint(6, 10)),
        }
        return [
            header | {"quantity": rng.randint(4, 14)} for _ in range(rng.randint(1, 6))
        ]

    anomalies = {
        "PRICE": [{"unit_price": 25.0, "quantity": 4}],
        "FREE_GOODS": [{"unit_price": 0.0}, {}],
        "MONTH": [{"invoice_date": date(2002, 1, 31)}],
        "WEEKDAY": [{"invoice_date": date(2020, 1, 12)}],
        "AMOUNT": [{"sku": "rare", "unit_price": 9000.0}],
    }
    rows = [
        row
        for n in range(600)
        for row in make_normal_lines(f"{'old' if n < 500 else 'new'}{n}")
    ]
    rows += [
        row | {"filename": reason}
        for reason, overrides in anomalies.items()
        for row in overrides
    ]
    profiles_df = materialize(
        anomaly.build_file_profiles(make_invoice_lines(spark, *rows))
    )
    anomaly.train(profiles_df.filter("filename LIKE 'old%'"), str(tmp_path / "model"))
    scored_df = anomaly.score(
        anomaly.load(spark, str(tmp_path / "model")),
        profiles_df.filter("filename NOT LIKE 'old%'"),
    )
    assert_rows_equal(
        scored_df.filter("review").select("filename", "reason"),
        [(reason, reason) for reason in anomalies],
    )
