"""Tests for the CLI and settings files."""

from __future__ import annotations

import json
from datetime import date

import pytest

from leadmill import cli
from leadmill.functions.text import KeywordSet
from leadmill.settings import DEFAULTS, Category, apply_overrides
from tests.support import write_input_folder, collect_sorted


def test_runs_job_with_settings_file_and_as_of_date(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    folder = write_input_folder(
        tmp_path / "in",
        contacts=[{"domain": "acme.test", "last_funding_date": "Jan 2026"}],
    )
    (tmp_path / "desk.json").write_text(
        json.dumps({"signals": {"high_funding_months": 18}})
    )
    cli.main(
        [
            "funding_signal",
            "--input",
            folder,
            "--output",
            str(tmp_path / "out"),
            "--as-of",
            "2027-06-01",
            "--settings",
            str(tmp_path / "desk.json"),
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert "acme.test" in capsys.readouterr().out
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert collect_sorted(saved_df, "funding_recency_months", "funding_intent") == [
        (17, "HIGH")
    ]


def test_job_options_are_exposed_as_cli_flags(capsys):
    with pytest.raises(SystemExit):
        cli.main(["hiring_signal_backfill", "--help"])
    assert "--only-date" in capsys.readouterr().out


def test_overrides_apply_to_nested_settings():
    category = {
        "name": "ads",
        "url_marker": "ads",
        "company_type": "Ad Agency",
        "target": 9,
        "country_limit": 3,
    }
    settings = apply_overrides(
        DEFAULTS,
        {
            "as_of": "2027-01-31",
            "categories": [category],
            "weights": {"post": {"high": 20}},
            "titles": {"qualify": [[1, {"words": ["cro"]}]]},
        },
    )
    assert settings.as_of == date(2027, 1, 31)
    assert settings.categories == (Category(**category),)
    assert (settings.weights.post.high, settings.weights.post.med) == (20, 3)
    assert settings.titles.qualify == ((1, KeywordSet(words=("cro",))),)
    assert settings.sites == DEFAULTS.sites
    with pytest.raises(AttributeError, match="wieghts"):
        apply_overrides(DEFAULTS, {"wieghts": {}})
