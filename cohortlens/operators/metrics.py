"""Classification metrics as aggregates. Dropping out is the positive class.

Inputs hold ``dropped_out`` and, as needed, ``probability`` and ``predicted``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cohortlens.functions.labels import title_case
from cohortlens.functions.numeric import ratio_or_zero, rounded_ratio
from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds, risk_tier
from cohortlens.functions.routing import vulnerability_segment
from cohortlens.functions.sql import lookup
from cohortlens.operators.assessment import get_latest_scores
from cohortlens.operators.frames import with_columns, unpivot_columns, aggregate_by
from cohortlens.operators.history import compute_dropout_labels
from cohortlens.operators.ranking import with_row_number, number_rows

# The kinds of model, in the order that settles a tie between them.
MODEL_ORDER = ("KNN", "Naive Bayes", "Decision Tree", "SVM", "Neural Network")

# Each metric as a numerator and a denominator of confusion counts.
CONFUSION_METRICS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
}

METRIC_DIGITS = 4

_PER_MODEL = ("model_name",)


def get_labelled_predictions(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Each model's latest score for each student whose outcome is known. Above one half it predicts dropout."""
    latest = get_latest_scores(scores, per=["model_name", "student_id"])
    return latest.join(compute_dropout_labels(records), "student_id").selectExpr(
        "model_name",
        "student_id",
        "dropped_out",
        "probability",
        "probability > 0.5 AS predicted",
    )


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str], **further: str
) -> DataFrame:
    """True and false positives and negatives per group, and any ``further`` aggregates."""
    return aggregate_by(
        predictions,
        by,
        tp="count_if(predicted AND dropped_out)",
        fp="count_if(predicted AND NOT dropped_out)",
        fn="count_if(NOT predicted AND dropped_out)",
        tn="count_if(NOT predicted AND NOT dropped_out)",
        **further,
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts, rounded; an undefined one is 0."""
    return with_columns(
        counts,
        **{
            name: f"coalesce({rounded_ratio(*ratio, METRIC_DIGITS)}, 0D)"
            for name, ratio in CONFUSION_METRICS.items()
        },
    )


def flag_best_model(results: DataFrame) -> DataFrame:
    """Add ``is_best`` to one row per model: true for the greatest F1, ties going to the earlier kind."""
    precedence = lookup(
        "model_name",
        {name: index for index, name in enumerate(MODEL_ORDER)},
        len(MODEL_ORDER),
    )
    ranked = with_row_number(
        results, [desc("f1_score"), expr(precedence), "model_name"], "_place"
    )
    return with_columns(ranked, is_best="_place = 1").drop("_place")


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Confusion counts, metrics and ``is_best`` for each model."""
    return flag_best_model(
        with_metrics(compute_confusion_counts(predictions, ["model_name"]))
    )


def unpivot_metrics(
    results: DataFrame, metrics: Sequence[str] = tuple(CONFUSION_METRICS)
) -> DataFrame:
    """One row per model and metric, with a heading for charts."""
    return with_columns(
        unpivot_columns(results, metrics, "metric", "value", keep=["model_name"]),
        label=title_case("metric"),
    )


def _count_by_score(
    predictions: DataFrame, by: Sequence[str] = _PER_MODEL
) -> DataFrame:
    return aggregate_by(
        predictions, [*by, "probability"], n="count(*)", leavers="count_if(dropped_out)"
    )


def _auc_from_score_counts(
    levels: DataFrame, by: Sequence[str] = _PER_MODEL
) -> DataFrame:
    """The rank-sum form of the ROC area, given each level's ``n_flagged``: the students at or above it."""
    totals = aggregate_by(
        levels,
        by,
        n_dropped="sum(leavers)",
        n_retained="sum(n - leavers)",
        # Over all leavers, how many students score higher; equal scores, their own included, count half.
        outranked_by="sum(leavers * (n_flagged - n / 2))",
    )
    pairs = "double(n_dropped) * n_retained"
    lost_pairs = "(outranked_by - pow(n_dropped, 2) / 2)"
    area = rounded_ratio(f"{pairs} - {lost_pairs}", pairs, METRIC_DIGITS)
    return totals.selectExpr(*by, "n_dropped", "n_retained", f"{area} AS roc_auc")


def _cumulative_score_counts(
    predictions: DataFrame, by: Sequence[str] = _PER_MODEL
) -> DataFrame:
    """Issued scores have four decimals, so a model's window holds at most 10,001 levels whatever the cohort."""
    at_or_above = f"OVER (PARTITION BY {', '.join(by)} ORDER BY probability DESC)"
    return with_columns(
        _count_by_score(predictions, by),
        n_flagged=f"sum(n) {at_or_above}",
        tp=f"sum(leavers) {at_or_above}",
    )


def compute_rounded_roc_auc(
    predictions: DataFrame, by: Sequence[str] = _PER_MODEL
) -> DataFrame:
    """The exact ROC area of each group's issued scores; null without both a leaver and a stayer."""
    return _auc_from_score_counts(_cumulative_score_counts(predictions, by), by)


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """The exact ROC area of a few models whose scores are unrounded and so may all differ."""
    levels = _count_by_score(predictions)
    order = [desc("probability")]
    return _auc_from_score_counts(
        number_rows(
            levels, order, within="model_name", weight="n", position="n_flagged"
        )
    )


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Alert volume, precision, recall and false-positive rate with each issued score taken as the cut."""
    model = "OVER (PARTITION BY model_name)"
    levels = with_columns(
        _cumulative_score_counts(predictions),
        all_leavers=f"sum(leavers) {model}",
        all_stayers=f"sum(n - leavers) {model}",
    )
    return levels.selectExpr(
        "model_name",
        "probability AS threshold",
        "n_flagged",
        "tp",
        "tp / n_flagged AS precision",
        f"{ratio_or_zero('tp', 'all_leavers')} AS recall",
        f"{ratio_or_zero('n_flagged - tp', 'all_stayers')} AS false_positive_rate",
    )


def errors_by_segment(predictions: DataFrame, profiles: DataFrame) -> DataFrame:
    """How well each model is calibrated, and whom it misses or wrongly flags, in each vulnerability segment."""
    segments = profiles.selectExpr(
        "student_id", f"{vulnerability_segment()} AS segment"
    )
    return aggregate_by(
        predictions.join(segments, "student_id"),
        ["model_name", "segment"],
        n_students="count(*)",
        dropout_rate="count_if(dropped_out) / count(*)",
        mean_probability="avg(probability)",
        recall=ratio_or_zero(
            "count_if(predicted AND dropped_out)", "count_if(dropped_out)"
        ),
        false_positive_rate=ratio_or_zero(
            "count_if(predicted AND NOT dropped_out)", "count_if(NOT dropped_out)"
        ),
    )


def outcomes_by_tier(
    predictions: DataFrame, cuts: TierThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Promised against observed dropout in each model's tiers, and each tier's share of the model's leavers."""
    tiers = aggregate_by(
        with_columns(predictions, risk_tier=risk_tier("probability", cuts)),
        ["model_name", "risk_tier"],
        n_students="count(*)",
        n_dropped="count_if(dropped_out)",
        mean_probability="avg(probability)",
        dropout_rate="count_if(dropped_out) / count(*)",
    )
    return with_columns(
        tiers,
        share_of_leavers=ratio_or_zero(
            "n_dropped", "sum(n_dropped) OVER (PARTITION BY model_name)"
        ),
    )
