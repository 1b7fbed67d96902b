"""Predict base severity from the description for CVEs that have no usable CVSS vector."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from vulnsift.frames import extend, project
from vulnsift.functions.cvss.severity import SEVERITIES, severity
from vulnsift.functions.sql import literal, lookup
from vulnsift.models import IS_HOLDOUT, report_holdout_metrics
from vulnsift.operators.scoring import with_base_score
from vulnsift.session import checkpoint_and_count
from vulnsift.sources.storage import Folder

N_FEATURES = 1 << 15


def _build_examples(reconciled: DataFrame) -> DataFrame:
    with_text = extend(
        reconciled, text="coalesce(nullif(NVD_Description, ''), Mitre_Description)"
    ).filter("text != ''")
    vector = "coalesce(NVD_vectorString, Mitre_vectorString)"
    version = "coalesce(NVD_version, Mitre_version)"
    return project(
        with_base_score(with_text, vector, version, "used"),
        "CVE_ID",
        "text",
        row_use=f"CASE WHEN used_tenths IS NULL THEN 'predict' WHEN {IS_HOLDOUT} THEN 'holdout' ELSE 'train' END",
        base_severity=severity("used_tenths", "used_family"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Add binary unigram and bigram features for the full text. Hashing avoids an extra pass to build a vocabulary."""
    tokenized = extend(
        examples, words=rf"regexp_extract_all(lower(text), {literal(r'\p{L}+')}, 0)"
    )
    bigrams = "transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1)))"
    terms = extend(tokenized, terms=f"concat(words, {bigrams})")
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    ).transform(terms)


def _train(examples: DataFrame, classes: list[str], location: str) -> None:
    """Fit and save the model, along with the mapping from class index to severity."""
    label = lookup(
        "base_severity", {level: index for index, level in enumerate(classes)}
    )
    training = extend(examples.filter("row_use = 'train'"), label=label)
    NaiveBayes().fit(_with_features(training)).save(f"{location}/model")
    Folder(examples.sparkSession, location).write_text("classes.txt", " ".join(classes))


def _predict(examples: DataFrame, location: str) -> DataFrame:
    classes = (
        examples.sparkSession.read.text(f"{location}/classes.txt").first().value.split()
    )
    return project(
        NaiveBayesModel.load(f"{location}/model").transform(_with_features(examples)),
        "CVE_ID",
        "row_use",
        "base_severity",
        predicted_severity=f"{literal(classes)}[int(prediction)]",
    )


def predict(reconciled: DataFrame, location: str) -> DataFrame:
    """Predict severities for CVEs with a description in any daily catalogue, using the model saved at ``location``."""
    return _predict(_build_examples(reconciled), location).drop("row_use")


def train_and_predict(reconciled: DataFrame, location: str) -> DataFrame:
    """Fit naive Bayes in one pass, save it to a new ``location``, and reload it to score every CVE with a description.

    ``row_use`` indicates whether a CVE is in the training set, in the holdout set, or unlabelled. If there is no
    training data, no model is saved and the predictions are null.
    """
    train_filters = {
        level: f"row_use = 'train' AND base_severity = '{level}'"
        for level in SEVERITIES
    }
    examples, counts = checkpoint_and_count(
        _build_examples(reconciled), **train_filters
    )
    if not (classes := [level for level in SEVERITIES if counts[level]]):
        return project(
            examples,
            "CVE_ID",
            "row_use",
            "base_severity",
            predicted_severity="string(NULL)",
        )

    _train(examples, classes, location)
    predictions = _predict(examples, location)
    metrics = project(
        predictions.filter("row_use = 'holdout'"),
        n_cves="count(*)",
        accuracy="avg(int(predicted_severity = base_severity))",
        accuracy_of_guessing=f"avg(int(base_severity = '{max(classes, key=counts.get)}'))",
    )
    report_holdout_metrics(reconciled.sparkSession, location, metrics.first().asDict())
    return predictions
