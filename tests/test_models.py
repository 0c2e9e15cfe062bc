"""Tests for the ML jobs: held-out performance, test label leakage and model persistence."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import pandas as pd
import pytest

from leadmill.plans import models, sql
from leadmill.sources.warehouse import Warehouse
from tests.support import (
    collect_row_counts,
    connect_duckdb,
    write_input_folder,
    collect_sorted,
    read_tables,
)


def area_under_roc(rows, score_fn):
    labels = pd.Series([row.label for row in rows])
    ranks = pd.Series([score_fn(row) for row in rows]).rank()
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (ranks[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def assert_beats_baseline(rows, group_fn, report_df):
    train, test = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    base_rates = {
        g: mean(float(row.label) for row in train if group_fn(row) == g)
        for g in set(map(group_fn, train))
    }
    model_auc = area_under_roc(test, lambda row: row.probability)
    baseline_auc = area_under_roc(test, lambda row: base_rates.get(group_fn(row), 0.5))
    assert all(0 <= row.probability <= 1 for row in rows)
    assert model_auc > baseline_auc
    assert dict(
        collect_sorted(report_df, "predictor", "area_under_roc")
    ) == pytest.approx({"model": model_auc, "baseline": baseline_auc})


def test_qualification_propensity(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.1")
    rows = models.qualification_propensity(spark, folder, str(tmp_path)).collect()
    companies = (
        connect_duckdb(folder)
        .sql(
            f"""
        SELECT domain, source, company_qualified, CASE WHEN company_qualified IS NULL THEN 'score'
            WHEN company_no % 5 = 0 THEN 'test' ELSE 'train' END
        FROM ({sql.build_statement("company_master")})
        LEFT JOIN ({sql.build_statement("stream_company_qualification")}) USING (domain)"""
        )
        .fetchall()
    )
    assert Counter((r.domain, r.label, r.split) for r in rows) == Counter(
        (c[0], *c[2:]) for c in companies
    )
    source_by_domain = {company[0]: company[1] for company in companies}
    report_df = Warehouse(spark, str(tmp_path)).load("reports/qualification_propensity")
    assert_beats_baseline(rows, lambda row: source_by_domain[row.domain], report_df)


def test_email_findability(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.01")
    contacts = {row["ord"]: row for row in read_tables(folder)["contacts"]}
    warehouse = Warehouse(spark, str(tmp_path))
    predictions_df = models.email_findability(spark, folder, str(tmp_path))
    rows = predictions_df.collect()
    assert_beats_baseline(
        rows,
        lambda row: contacts[row.ord]["country"],
        warehouse.load("reports/email_findability"),
    )
    train_domains, test_domains = (
        {contacts[r.ord]["domain"] for r in rows if r.split == split}
        for split in ("train", "test")
    )
    assert not train_domains & test_domains

    for row in rows:
        if row.split == "test":
            contacts[row.ord] |= {
                "email": None if row.label else "made-up@a.test",
                "email_status": "tried",
            }
    flipped_dir = write_input_folder(
        tmp_path / "flipped", contacts=list(contacts.values())
    )
    expected = collect_row_counts(predictions_df.select("ord", "probability"))
    assert (
        collect_row_counts(
            models.email_findability(spark, flipped_dir).select("ord", "probability")
        )
        == expected
    )

    (model_dir,) = warehouse.paths("models/email_findability")
    assert (
        collect_row_counts(
            models.email_findability(spark, flipped_dir, model_dir=model_dir).select(
                "ord", "probability"
            )
        )
        == expected
    )


def test_agency_category_model(spark, data_dir, tmp_path):
    agencies = read_tables(str(data_dir / "sf0.01"))["directory_raw"]
    uppercased_agencies = [
        {"ord": -row["ord"], "tagline": (row["tagline"] or " ").upper()}
        for row in agencies
    ]
    folder = write_input_folder(
        tmp_path / "in", directory_raw=agencies + uppercased_agencies
    )
    rows = {
        row.ord: row
        for row in models.agency_category_model(spark, folder, str(tmp_path)).collect()
    }
    test = [row for row in rows.values() if row.split == "test"]
    ((majority_label, _),) = Counter(
        row.label for row in rows.values() if row.split == "train"
    ).most_common(1)
    accuracy = mean(float(row.predicted == row.label) for row in test)
    baseline_accuracy = mean(float(majority_label == row.label) for row in test)
    assert accuracy >= baseline_accuracy + 0.15
    assert all(
        row.predicted and row.predicted == rows[-ordinal].predicted
        for ordinal, row in rows.items()
    )
    report = (
        Warehouse(spark, str(tmp_path)).load("reports/agency_category_model").first()
    )
    assert tuple(report) == pytest.approx((len(test), accuracy, baseline_accuracy))


@pytest.mark.parametrize("trained", [False, True], ids=["no train rows", "one label"])
def test_models_fall_back_on_insufficient_training_data(spark, tmp_path, trained):
    folder = write_input_folder(
        tmp_path,
        contacts=[
            {"domain": "a.test", "email_status": "not_found" if trained else None}
        ],
        directory_raw=[{"category": "sales-consulting" if trained else None}],
    )
    assert models.email_findability(spark, folder).first().probability == (
        0.0 if trained else 0.5
    )
    assert models.agency_category_model(spark, folder).first().predicted == (
        "sales-consulting" if trained else None
    )


def test_learns_synthetic_pattern_and_scores_unlabeled_companies(spark, tmp_path):
    def make_company(index):
        employee_range = "101-200" if index % 2 else "11-50"
        return {
            "website": f"c{index}.test",
            "hq_country": "US",
            "employee_range": employee_range,
        }

    def make_search(index):
        return {
            "domain": f"c{index}.test",
            "results": [None, {"headline": "Sales" if index % 2 else None}],
        }

    folder = write_input_folder(
        tmp_path,
        registry_raw=[*map(make_company, range(42)), {}],
        employee_searches=list(map(make_search, range(40))),
    )
    unlabeled_df = models.qualification_propensity(spark, folder).where(
        "split = 'score'"
    )
    (_, small_company_prob), (_, large_company_prob) = collect_sorted(
        unlabeled_df, "domain", "probability"
    )
    assert small_company_prob < 0.2 and large_company_prob > 0.8
