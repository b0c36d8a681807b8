"""Import and export models as saved MLlib pipelines for use with other Spark applications."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.feature import (
    HashingTF,
    IDFModel,
    IndexToString,
    SQLTransformer,
    StopWordsRemover,
    StringIndexerModel,
    Tokenizer,
)

from moodmill.functions.text import clean_text_sql
from moodmill.operators.classifier import SentimentModel
from moodmill.operators.features import Featurizer, TrainingCounts, idf_weighting

_FITTED_STAGES = (
    StringIndexerModel,
    Tokenizer,
    StopWordsRemover,
    HashingTF,
    IDFModel,
    NaiveBayesModel,
)


def export_pipeline(model: SentimentModel, path: str) -> None:
    """Save a model to a new directory as a standalone ``PipelineModel`` usable from any Spark language.

    The pipeline requires a non-null ``text`` column. Its outputs include ``prediction`` (the class label) and
    ``probability`` (a vector in the order of the last stage's labels).
    """
    featurizer = model.featurizer
    clean_text_expr = clean_text_sql("text", featurizer.folds_accents)
    stop_words = list(featurizer.stop_words)
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {clean_text_expr} AS text_clean FROM __THIS__"
        ),
        Tokenizer(inputCol="text_clean", outputCol="all_tokens"),
        StopWordsRemover(
            inputCol="all_tokens",
            outputCol="tokens",
            stopWords=stop_words,
            caseSensitive=True,
        ),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=featurizer.n_buckets),
        idf_weighting(model.counts.idf),
        model.naive_bayes.copy()
        .setProbabilityCol("probability")
        .setPredictionCol("label_idx"),
        IndexToString(
            inputCol="label_idx", outputCol="prediction", labels=list(model.labels)
        ),
    ]
    PipelineModel(stages).save(path)


def _recover_counts(
    labels: list[str], idf: IDFModel, bayes: NaiveBayesModel
) -> TrainingCounts:
    """Invert the smoothing and log transform, assuming each class's least likely bucket has a count of zero."""
    smoothing = bayes.getSmoothing()
    log_likelihood = bayes.theta.toArray()
    idf_weights = idf.idf.toArray()
    n_rows = (
        np.exp(bayes.pi.toArray()) * (idf.numDocs + len(labels) * smoothing) - smoothing
    )
    tfidf = smoothing * np.expm1(
        log_likelihood - log_likelihood.min(axis=1, keepdims=True)
    )
    term_counts = np.divide(
        tfidf, idf_weights, out=np.zeros_like(tfidf), where=idf_weights > 0
    )
    rounded_counts = [
        np.rint(counts).astype(np.int64)
        for counts in (n_rows, term_counts, idf.docFreq)
    ]
    return TrainingCounts(tuple(labels), *rounded_counts)


def import_pipeline(path: str, version: str) -> SentimentModel:
    """Import an MLlib pipeline with label indexer, tokenizer, stop-word remover, hashed TF-IDF and naive Bayes stages.

    The pipeline must have been fitted on text cleaned with this library's training rule. It is rejected if its
    weights cannot be reproduced exactly.
    """
    stages = {type(stage): stage for stage in PipelineModel.load(path).stages}
    if missing := [
        stage_type.__name__ for stage_type in _FITTED_STAGES if stage_type not in stages
    ]:
        raise ValueError(f"the pipeline at {path} has no {', '.join(missing)}")
    indexer, _, remover, hashing_tf, idf, bayes = (
        stages[stage_type] for stage_type in _FITTED_STAGES
    )
    if hashing_tf.getBinary() or bayes.getModelType() != "multinomial":
        raise ValueError(
            f"the pipeline at {path} is no multinomial model of term counts"
        )

    stop_words = {
        word if remover.getCaseSensitive() else word.lower()
        for word in remover.getStopWords()
    }
    featurizer = Featurizer(tuple(sorted(stop_words)), hashing_tf.getNumFeatures())
    model = SentimentModel(
        featurizer,
        _recover_counts(indexer.labels, idf, bayes),
        version,
        bayes.getSmoothing(),
    )
    weight_pairs = (
        (model.counts.idf, idf.idf),
        (model.log_prior, bayes.pi),
        (model.log_likelihood, bayes.theta),
    )
    if not all(
        np.allclose(actual, expected.toArray(), rtol=0, atol=1e-9)
        for actual, expected in weight_pairs
    ):
        raise ValueError(
            f"the weights of the pipeline at {path} cannot be reproduced; train on its data instead"
        )
    return model
