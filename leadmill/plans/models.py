"""Jobs that train models on historical results.

Each job saves its model to ``models/<job>`` and its test metrics, alongside a baseline, to
``reports/<job>``. Pass a saved model's directory as ``model_dir`` to score new data without retraining.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import project
from leadmill.operators import companies, models, people
from leadmill.plans.companies import build_companies_with_ids
from leadmill.plans.people import load_classified_people
from leadmill.plans.run import Run
from leadmill.runtime import materialize
from leadmill.settings import DEFAULTS, Settings


def _train_and_evaluate(
    run: Run,
    name: str,
    model_dir: str | None,
    fit: Callable[[], PipelineModel | None],
    predict: Callable[[PipelineModel | None], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    model = PipelineModel.load(model_dir) if model_dir else fit()

    def predict_and_evaluate() -> DataFrame:
        predictions = materialize(predict(model))
        run.report(name, evaluate(predictions))
        return predictions

    steps = [predict_and_evaluate]
    if model is not None and not model_dir:
        steps.append(lambda: run.warehouse.publish(f"models/{name}", model.save))
    return run.together(*steps)[0]


def qualification_propensity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a company has a sales team, to prioritise companies not yet searched."""
    run = Run(spark, input_dir, output_dir, settings)
    master = build_companies_with_ids(
        run, "source", "headcount_min", "last_funding_type"
    )
    classified_people = load_classified_people(
        run, companies.filter_complete_profiles(master, settings.sites)
    )
    examples = materialize(
        models.build_company_examples(
            master, people.aggregate_company_staffing(classified_people)
        )
    )
    predictions = _train_and_evaluate(
        run,
        "qualification_propensity",
        model_dir,
        fit=lambda: models.fit_probability(examples, list(models.COMPANY_FEATURES)),
        predict=lambda model: models.predict_probability(model, examples),
        evaluate=lambda df: models.evaluate_auc(df, baseline_group="source"),
    )
    return project(predictions, "domain", "split", "label", "probability")


def email_findability(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict from past lookups the probability of finding each contact's email, to prioritise new lookups."""
    run = Run(spark, input_dir, output_dir)
    examples = materialize(models.build_contact_examples(run.table("contacts")))
    predictions = _train_and_evaluate(
        run,
        "email_findability",
        model_dir,
        fit=lambda: models.fit_probability(examples, list(models.CONTACT_FEATURES)),
        predict=lambda model: models.predict_probability(model, examples),
        evaluate=lambda df: models.evaluate_auc(df, baseline_group="country"),
    )
    return project(predictions, "ord", "split", "label", "probability")


def agency_category_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict an agency's category from its tagline, so that uncategorised agencies can be assigned a type."""
    run = Run(spark, input_dir, output_dir, settings)
    categories = [category.name for category in settings.categories]
    examples = materialize(
        models.build_agency_examples(run.table("directory_raw"), categories)
    )
    predictions = _train_and_evaluate(
        run,
        "agency_category_model",
        model_dir,
        fit=lambda: models.fit_category(examples),
        predict=lambda model: models.predict_category(model, examples),
        evaluate=models.category_quality,
    )
    return project(predictions, "ord", "split", "label", "predicted")
