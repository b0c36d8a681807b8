"""Tests that models imported from or exported to MLlib pipelines produce the same scores."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    StopWordsRemover,
    StringIndexer,
    Tokenizer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from moodmill.cli import main
from moodmill.functions.text import clean_text
from moodmill.operators.classifier import fit_model
from moodmill.operators.features import Featurizer
from moodmill.plans import common
from moodmill.sources.models import load_model
from moodmill.sources.pipelines import export_pipeline, import_pipeline
from tests.support import collect_column


@pytest.fixture
def labelled(spark, data_dir):
    return common.read_labelled_comments(spark, data_dir)


def save_fitted_pipeline(labelled_df, path, n_buckets):
    stages = [
        StringIndexer(inputCol="label", outputCol="class"),
        Tokenizer(inputCol="cleaned", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="kept", stopWords=["The", "el"]),
        HashingTF(inputCol="kept", outputCol="counts", numFeatures=n_buckets),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(labelCol="class", smoothing=0.5),
    ]
    pipeline = Pipeline(stages=stages).fit(
        labelled_df.withColumn("cleaned", clean_text("texto"))
    )
    pipeline.save(path)
    return pipeline


def assert_same_probabilities(model_df, pipeline_df):
    model_probabilities = collect_column(
        model_df.orderBy("id"), F.map_values("probabilities")
    )
    pipeline_probabilities = collect_column(
        pipeline_df.orderBy("id"), vector_to_array("probability")
    )
    np.testing.assert_allclose(model_probabilities, pipeline_probabilities, atol=1e-9)


@pytest.mark.parametrize(
    "featurizer", [Featurizer(("the", "el")), Featurizer(folds_accents=True)]
)
def test_exported_pipeline_matches_model_scores(labelled, path, featurizer):
    model = fit_model(labelled, featurizer)
    export_pipeline(model, path("pipeline"))
    pipeline_df = PipelineModel.load(path("pipeline")).transform(
        labelled.selectExpr("id", "texto AS text")
    )
    model_df = model.score(labelled, "texto")
    assert_same_probabilities(model_df, pipeline_df)
    assert collect_column(pipeline_df.orderBy("id"), "prediction") == collect_column(
        model_df.orderBy("id"), "prediction"
    )


def test_imported_model_matches_pipeline_scores(spark, labelled, path):
    pipeline = save_fitted_pipeline(labelled, path("pipeline"), 2**15)
    assert (
        main(
            [
                "import-model",
                "--pipeline",
                path("pipeline"),
                "--models",
                path("models"),
                "--version",
                "v7",
            ]
        )
        == 0
    )
    model_df = load_model(spark, path("models"), "v7").score(labelled, "texto")
    assert_same_probabilities(
        model_df,
        pipeline.transform(labelled.withColumn("cleaned", clean_text("texto"))),
    )


def test_import_rejects_pipeline_with_unrecoverable_counts(labelled, path):
    save_fitted_pipeline(labelled, path("crowded"), 4)
    with pytest.raises(ValueError, match="cannot be reproduced"):
        import_pipeline(path("crowded"), "v7")


def test_import_rejects_pipeline_missing_required_stages(spark, path):
    PipelineModel([Tokenizer()]).save(path("pipeline"))
    with pytest.raises(ValueError, match="has no StringIndexerModel"):
        import_pipeline(path("pipeline"), "v7")
