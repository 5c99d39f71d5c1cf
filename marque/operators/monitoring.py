"""Evaluate the logged predictions of deployed models against current ground truth labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.aggregates import total
from marque.plans.joins import salted_join, with_group_aggregates
from marque.plans.staging import materialize


def _zip_vins_and_predictions() -> Column:
    return F.arrays_zip(
        F.col("reply.vins").alias("vin"), F.col("reply.predictions").alias("prediction")
    )


def _is_answer() -> Column:
    return F.col("vin").isNotNull() & F.col("prediction").isNotNull()


def _with_true_model(
    predictions: DataFrame, ground_truth: DataFrame, salt_by: list[str]
) -> DataFrame:
    return salted_join(
        materialize(predictions),
        ground_truth.select("vin", F.col("model").alias("true_model")),
        ["vin"],
        salt_by,
    )


def explode_logged_predictions(responses: DataFrame) -> DataFrame:
    """Return one row per response item with a non-null ``vin`` and ``old_prediction``. ``item_no`` is 1-based."""
    return (
        responses.dropDuplicates(["response_id"])
        .select(
            "response_id",
            "run_id",
            F.posexplode(_zip_vins_and_predictions()).alias("place", "item"),
        )
        .select(
            "response_id", (F.col("place") + 1).alias("item_no"), "run_id", "item.*"
        )
        .filter(_is_answer())
        .withColumnRenamed("prediction", "old_prediction")
    )


def with_rescoring_effects(rescored: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add the ``true_model`` and the ``effect`` of the new prediction: same, fixed, broken or changed."""
    old = F.col("old_prediction")
    new = F.col("new_prediction")
    true_model = F.col("true_model")
    effect = (
        F.when(old == new, "same")
        .when(new == true_model, "fixed")
        .when(old == true_model, "broken")
    )
    labelled = _with_true_model(rescored, ground_truth, ["response_id", "item_no"])
    return labelled.withColumn("effect", effect.otherwise("changed"))


def _count_predictions_with_truth(
    responses: DataFrame, ground_truth: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Count predictions per VIN and predicted value as ``answers``, and add the VIN's ``true_model``.

    Responses are deduplicated by ID. A response without predictions produces a row with a count of zero.
    """
    prediction_counts = (
        responses.dropDuplicates(["response_id"])
        .select(*group_cols, F.inline_outer(_zip_vins_and_predictions()))
        .groupBy(*group_cols, "vin", "prediction")
        .agg(F.count_if(_is_answer()).alias("answers"))
    )
    return _with_true_model(
        prediction_counts, ground_truth, [*group_cols, "prediction"]
    )


def compute_accuracy_per_run(
    responses: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Return each run's prediction counts and its accuracy on the VINs in ``ground_truth`` (one model per VIN)."""
    true_model = F.col("true_model")
    return (
        _count_predictions_with_truth(responses, ground_truth, ["run_id"])
        .groupBy("run_id")
        .agg(
            total("answers").alias("answers"),
            total("answers", true_model.isNotNull()).alias("judged"),
            total("answers", true_model == F.col("prediction")).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide("correct", "judged"))
    )


def compute_confusion_matrix(
    responses: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Count predictions per true and predicted model, with each count's share of the true model's total."""
    cells = materialize(
        _count_predictions_with_truth(responses, ground_truth, [])
        .groupBy("true_model", "prediction")
        .agg(total("answers", F.col("true_model").isNotNull()).alias("answers"))
        .filter(F.col("answers") > 0)
    )
    cells = with_group_aggregates(
        cells, ["true_model"], [F.sum("answers").alias("all")], salt_by=["prediction"]
    )
    return cells.select(
        "true_model",
        "prediction",
        "answers",
        (F.col("answers") / F.col("all")).alias("share"),
    )
