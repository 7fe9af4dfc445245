"""Audit how much look-ahead leakage from gap filling inflates a model's holdout metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.columns import DAY_KEY, LABEL
from petrichor.functions.decisions import predicted_class
from petrichor.models.ensemble import resolve_ensemble
from petrichor.models.scoring import with_scores
from petrichor.operators.features import count_changed_inputs
from petrichor.operators.folds import in_holdout
from petrichor.operators.lookahead import with_past_only_inputs
from petrichor.operators.reports import accuracy_and_f1
from petrichor.operators.reshape import stack_rows
from petrichor.plans.collection import build_raw_for_features_since
from petrichor.sources.files import write_csv
from petrichor.sources.workspace import materialize, output_folder


def lookahead_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each holdout row twice: with the standard features and using only data up to its date.

    ``flipped`` marks rows whose predicted class differs. Accuracy and rain-class F1 for both
    variants are written to ``lookahead``.
    """
    ensemble = resolve_ensemble(spark, data_dir, model_dir)
    raw = build_raw_for_features_since(spark, data_dir, ensemble.holdout_start)
    features = with_past_only_inputs(raw, ensemble.rain_threshold)
    n_changed_inputs = count_changed_inputs("past").alias("n_changed_inputs")
    baseline = with_scores(
        features.filter(in_holdout(ensemble.holdout_start)), ensemble
    ).select(
        *DAY_KEY, LABEL, n_changed_inputs, F.col("probability").alias("usual"), "past.*"
    )
    comparison = materialize(
        with_scores(baseline, ensemble)
        .withColumnsRenamed({"probability": "past_probability"})
        .select(
            *DAY_KEY,
            LABEL,
            F.when(F.isnotnull("predicted"), F.col("n_changed_inputs")).alias(
                "n_changed_inputs"
            ),
            F.col("usual").alias("probability"),
            "past_probability",
            (predicted_class(F.col("usual")) != F.col("predicted")).alias("flipped"),
        )
    )
    variants = {
        variant: {"predicted": predicted_class(F.col(score_col))}
        for variant, score_col in (
            ("usual", "probability"),
            ("past_only", "past_probability"),
        )
    }
    report = accuracy_and_f1(
        comparison.select(LABEL, stack_rows("inputs", variants)), ["inputs"]
    )
    write_csv(
        report, f"{output_folder(spark, output_dir, 'lookahead-audit')}/lookahead"
    )
    return comparison
