"""Models for prioritizing paid lookups and imputing missing agency categories.

Examples have a ``label`` and a ``split``: train, test, or score for unlabelled rows. Related rows
share a split to prevent leakage into the test set. Features are hashed, so no stage builds a
vocabulary and a saved model can score unseen values.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from leadmill.frames import aggregate, add_columns, lookup, project
from leadmill.functions.sql import case_when, is_in, literal_list
from leadmill.functions.text import (
    blank_to_null,
    clean,
    extract,
    extract_all,
    is_not_blank,
)
from leadmill.functions.urls import person_key
from leadmill.runtime import materialize, get_shared_folder
from leadmill.skew import salted_lookup

_PROBABILITY_DIGITS = 6
_MIN_HEADCOUNT = extract("replace(headcount, ',', '')", "[0-9]+", 0)

# Features for predicting whether a master company has a sales team.
COMPANY_FEATURES = {
    "kind": "coalesce(company_type, source)",
    "size": "ln(1D + headcount_min)",
    "funded": "last_funding_type IS NOT NULL",
    "has_page": "linkedin_url IS NOT NULL",
}
# Features for predicting whether a lookup will find a contact's email.
CONTACT_FEATURES = {
    "market": "coalesce(country, '')",
    "size": f"ln(1D + coalesce(try_cast({_MIN_HEADCOUNT} AS INT), 0))",
    "has_size": f"{_MIN_HEADCOUNT} IS NOT NULL",
    "has_profile": f"{person_key('person_linkedin_url')} IS NOT NULL",
}


def _train_test_split(group_id: str) -> str:
    """Return the ``split`` expression, holding out a fifth of the groups for testing."""
    return case_when(
        [("label IS NULL", "'score'"), (f"{group_id} % 5 = 0", "'test'")], "'train'"
    )


def build_company_examples(master: DataFrame, staffing: DataFrame) -> DataFrame:
    """Build features for master companies, labelled by whether a people search found a sales team."""
    labelled = master.join(
        project(staffing, "domain", label="company_qualified"), "domain", "left"
    )
    return project(
        labelled,
        "domain",
        "source",
        "label",
        split=_train_test_split("company_no"),
        **COMPANY_FEATURES,
    )


def build_contact_examples(contacts: DataFrame) -> DataFrame:
    """Build features for contacts, labelled by whether a lookup returned an email and split by company."""
    return project(
        salted_lookup(
            contacts, aggregate(contacts, ["domain"], first_ord="min(ord)"), ["domain"]
        ),
        "ord",
        "country",
        label=case_when(
            [(is_not_blank("email"), "true"), (is_not_blank("email_status"), "false")]
        ),
        split=_train_test_split("first_ord"),
        **CONTACT_FEATURES,
    )


def build_agency_examples(directory: DataFrame, categories: list[str]) -> DataFrame:
    """Build agency examples, labelled by category if it is in ``categories`` and split by profile URL."""
    category = clean("category")
    examples = project(
        directory,
        "ord",
        "tagline",
        profile=blank_to_null("source_url"),
        label=f"if({is_in(category, categories)}, {category}, NULL)",
    )
    examples = lookup(
        examples, aggregate(examples, ["profile"], first_ord="min(ord)"), ["profile"]
    )
    return add_columns(examples, split=_train_test_split("coalesce(first_ord, ord)"))


def _fit(stages: list, train_df: DataFrame) -> PipelineModel | None:
    return None if train_df.isEmpty() else Pipeline(stages=stages).fit(train_df)


def _strip_training_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which Spark cannot serialize for tasks once any write has been observed in it.
    """
    path = f"{get_shared_folder(spark)}/model-{uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def fit_probability(
    examples: DataFrame, features: Sequence[str]
) -> PipelineModel | None:
    """Fit a logistic regression on the train split, or return None if the split is empty.

    Identical rows are aggregated into one weighted row, so the examples are scanned once, not once per iteration.
    """
    train_df = add_columns(examples.filter("split = 'train'"), target="double(label)")
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 10
        ),
        LogisticRegression(
            labelCol="target",
            weightCol="weight",
            family="binomial",
            regParam=0.01,
            tol=1e-4,
        ),
    ]
    model = _fit(
        stages,
        materialize(aggregate(train_df, [*features, "target"], weight="count(*)")),
    )
    return (
        None if model is None else _strip_training_summary(model, examples.sparkSession)
    )


def predict_probability(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of the positive class, defaulting to 0.5 if there is no model."""
    if model is None:
        return add_columns(df, probability="0.5D")
    scored = model.transform(df).withColumn("_chances", vector_to_array("probability"))
    return project(
        scored, *df.columns, probability=f"round(_chances[1], {_PROBABILITY_DIGITS})"
    )


def evaluate_auc(predicted: DataFrame, baseline_group: str) -> DataFrame:
    """Compute the area under the ROC curve on the test split for the model and a baseline.

    The baseline scores each row with its group's positive rate in the train split. Rows are
    pre-aggregated by rounded score, so the cumulative sum covers at most a million rows.
    """
    df = add_columns(predicted, _group=f"array({baseline_group})")
    positive_rates = aggregate(
        df.filter("split = 'train'"), ["_group"], share="avg(double(label))"
    )
    baseline_score = f"round(coalesce(share, 0.5D), {_PROBABILITY_DIGITS})"
    scores = project(
        lookup(df.filter("split = 'test'"), positive_rates, ["_group"]),
        "label",
        f"stack(2, 'model', probability, 'baseline', {baseline_score}) AS (predictor, score)",
    )
    score_counts = add_columns(
        aggregate(
            scores,
            ["predictor", "score"],
            yes="count_if(label)",
            no="count_if(NOT label)",
        ),
        beaten="sum(no) OVER (PARTITION BY predictor ORDER BY score) - no / 2",
    )
    return aggregate(
        score_counts,
        ["predictor"],
        test_rows="sum(yes + no)",
        area_under_roc="try_divide(sum(yes * beaten), double(sum(yes)) * sum(no))",
    )


def _tokenize_tagline(agencies: DataFrame) -> DataFrame:
    """Add ``terms``, the lowercase tokens of the tagline."""
    return add_columns(
        agencies, terms=extract_all("lower(coalesce(tagline, ''))", r"[\p{L}0-9]+")
    )


def fit_category(examples: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model that predicts category from tagline, or return None if the train split is empty."""
    stages = [
        StringIndexer(
            inputCol="label", outputCol="target", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14),
        # Smoothing also applies to unused hash buckets, so a large value would overwhelm the minority classes.
        NaiveBayes(labelCol="target", smoothing=0.01),
    ]
    return _fit(stages, _tokenize_tagline(examples.filter("split = 'train'")))


def predict_category(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` category, which is null if there is no model."""
    if model is None:
        return add_columns(df, predicted="string(NULL)")
    label_indexer, *classifier_stages = model.stages
    scored = PipelineModel(classifier_stages).transform(_tokenize_tagline(df))
    predicted_label = f"array({literal_list(label_indexer.labels)})[int(prediction)]"
    return project(scored, *df.columns, predicted=predicted_label)


def category_quality(predicted: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a baseline that predicts the train split's majority class."""
    label_counts = aggregate(
        predicted.filter("label IS NOT NULL"),
        ["label"],
        trained="count_if(split = 'train')",
        tested="count_if(split = 'test')",
        correct="count_if(split = 'test' AND predicted = label)",
    )
    return aggregate(
        label_counts,
        test_rows="coalesce(sum(tested), 0)",
        accuracy="try_divide(sum(correct), sum(tested))",
        baseline_accuracy="try_divide(max_by(tested, struct(trained, label)), sum(tested))",
    )
