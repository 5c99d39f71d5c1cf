"""Predict vehicle attributes with multiple classifiers at once: one per make or one per label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.learning.candidates import Candidate
from marque.learning.examples import Examples, to_examples
from marque.learning.trainer import fit_classifier
from marque.operators.conflicts import get_consensus_labels
from marque.operators.mapping import map_labels, with_make
from marque.operators.records import label_values
from marque.plans.staging import materialize
from marque.schemas import LABEL_TYPES

PREDICTED_LABELS = ("model", "year", "body")


def predict_per_make(
    vins: DataFrame,
    pairs: DataFrame,
    wmi_makes: DataFrame,
    candidate: Candidate = Candidate(),
) -> DataFrame:
    """Look up each VIN's ``make`` and predict its model with a classifier trained only on that make's pairs."""
    examples = Examples(
        to_examples(with_make(pairs, wmi_makes), "model", split=F.col("make"))
    )
    return fit_classifier(examples, candidate).predict(
        with_make(vins, wmi_makes).drop("wmi"), split=F.col("make")
    )


def describe_vehicles(
    records: DataFrame,
    mappings: DataFrame,
    wmi_makes: DataFrame,
    candidate: Candidate = Candidate(),
) -> DataFrame:
    """Return one row per VIN with its make (by WMI prefix), consensus labels, and predictions for missing labels."""
    consensus_df = get_consensus_labels(records, PREDICTED_LABELS).select(
        "vin", *PREDICTED_LABELS
    )
    mapped_df = materialize(map_labels(consensus_df, mappings))
    values_df = label_values(mapped_df, PREDICTED_LABELS, keep=["vin"])
    classifier = fit_classifier(
        Examples(to_examples(values_df, "label_value", split=F.col("label_name"))),
        candidate,
    )

    report_df = with_make(mapped_df, wmi_makes).select("vin", "make", *PREDICTED_LABELS)
    split_by_output = {
        f"predicted_{label}": F.when(F.col(label).isNull(), label)
        for label in PREDICTED_LABELS
    }
    casts = {
        output: F.col(output).cast(LABEL_TYPES[label])
        for output, label in zip(split_by_output, PREDICTED_LABELS)
    }
    return classifier.predict_each(report_df, split_by_output).withColumns(casts)
