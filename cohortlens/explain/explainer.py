"""Explain a classifier: add ``probability``, ``phi`` and ``base_value`` to rows with ``student_id`` and ``features``."""

from pyspark.sql import DataFrame

from cohortlens.explain.background import summarize_cohort
from cohortlens.explain.importance import FeatureRanking
from cohortlens.explain.sampled_shapley import (
    WALK_PAIRS,
    explain_local_model,
    explain_knn,
    explain_distributed_model,
)
from cohortlens.explain.tree_shapley import explain_tree
from cohortlens.models.classifier import Classifier
from cohortlens.models.knn import NearestNeighbours
from cohortlens.models.naive_bayes import NaiveBayes
from cohortlens.models.tree import DecisionTree
from cohortlens.operators.frames import with_columns


def get_n_permutation_pairs(model: Classifier) -> int:
    return WALK_PAIRS if model.is_smooth else 4 * WALK_PAIRS


def explain_model_agnostic(df: DataFrame, model: Classifier) -> DataFrame:
    """Estimate Shapley values against a background dataset that summarises ``df``.

    The model's size determines only where the perturbed samples are scored, not which samples are used.
    """
    background = summarize_cohort(df, model.scaler)
    predictor = model.predictor()
    n_pairs = get_n_permutation_pairs(model)
    if predictor is not None:
        return explain_local_model(df, predictor, background, n_pairs)
    if isinstance(model, NearestNeighbours) and model.index:
        return explain_knn(df, model, background, n_pairs)
    return explain_distributed_model(df, model.score, background, n_pairs)


def explain(df: DataFrame, model: Classifier) -> DataFrame:
    """Compute exact Shapley values for a decision tree, or model-agnostic estimates for any other model."""
    return (
        explain_tree(df, model)
        if isinstance(model, DecisionTree)
        else explain_model_agnostic(df, model)
    )


def rank_features(train_df: DataFrame, model: Classifier) -> FeatureRanking:
    """Rank features by importance on the training data. Naive Bayes uses its exact log-odds contributions."""
    is_additive = isinstance(model, NaiveBayes)
    explained_df = (
        with_columns(train_df, phi=model.contributions())
        if is_additive
        else explain(train_df, model)
    )
    return FeatureRanking.of(explained_df)
