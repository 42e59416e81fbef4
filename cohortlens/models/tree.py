"""A class-weighted decision tree, grown by MLlib on unscaled features so that its rules can be read."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.functions.sql import literal_list, lookup, numeric_array_literal
from cohortlens.models.classifier import Classifier, Predictor, with_prediction
from cohortlens.models.encoding import FEATURES
from cohortlens.models.scaling import Scaler
from cohortlens.models.training_set import FINAL, TrainingSet
from cohortlens.operators.frames import with_columns
from cohortlens.runtime import run_concurrently
from cohortlens.sources.store import Store

MAX_DEPTH = 8
MIN_LEAF_ROWS = 10
CANDIDATE_THRESHOLDS = 64


class Node(NamedTuple):
    """A node's training weight and weighted share of leavers. Unless it is a leaf, also its split and children."""

    weight: float
    probability: float
    feature: int | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None


class PathCondition(NamedTuple):
    """One condition on the way to a leaf, and the share of the training weight that met it."""

    feature: int
    threshold: float
    goes_left: bool
    share: float

    def __str__(self) -> str:
        number = np.format_float_positional(self.threshold, trim="0")
        return f"{FEATURES[self.feature]} {'<=' if self.goes_left else '>'} {number}"


class _TreeArrays(NamedTuple):
    """The nodes of several trees as arrays. Each node has two ``children``; those of a leaf are the leaf itself."""

    roots: list[int]
    features: np.ndarray
    thresholds: np.ndarray
    probabilities: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, trees: Iterable["DecisionTree"]) -> Self:
        roots, rows, children = [], [], []
        for tree in trees:
            first = len(rows)
            for own, node in enumerate(tree.nodes):
                rows.append(
                    (node.feature or 0, node.threshold or 0.0, node.probability)
                )
                children += (
                    [first + own] * 2
                    if node.feature is None
                    else [first + node.left, first + node.right]
                )
            roots.append(len(rows) - 1)
        return cls(roots, *map(np.array, zip(*rows, strict=True)), np.array(children))


def _extract_nodes(model: DecisionTreeRegressionModel) -> tuple[Node, ...]:
    """The nodes with children before parents, so the root is last. PySpark shows them only on its JVM model."""
    nodes: list[Node] = []

    def read(grown: Any) -> int:
        node = Node(grown.impurityStats().count(), grown.prediction())
        if grown.numDescendants():
            split = grown.split()
            children = read(grown.leftChild()), read(grown.rightChild())
            node = Node(
                node.weight,
                node.probability,
                split.featureIndex(),
                split.threshold(),
                *children,
            )
        nodes.append(node)
        return len(nodes) - 1

    read(model._java_obj.rootNode())
    return tuple(nodes)


@dataclass(frozen=True)
class DecisionTree(Classifier):
    """The fitted ``nodes``, with the root last."""

    name = "Decision Tree"

    nodes: tuple[Node, ...]

    @classmethod
    def _grow(cls, training: TrainingSet, fit: int) -> Self:
        # Weighing each class by the other's size balances them in whole numbers, whose sums are exact in any order.
        sizes = {
            label: max(size, 1) for label, size in training.class_sizes(fit).items()
        }
        rows = training.train.filter(f"holdout <> {fit}").select(
            array_to_vector("features").alias("features"),
            expr("double(dropped_out) AS label"),
            expr(f"double(IF(dropped_out, {sizes[False]}, {sizes[True]})) AS weight"),
        )
        # The variance of a 0/1 label is half its Gini impurity, so the regressor finds the classifier's splits.
        # Unlike the classifier it keeps sibling leaves of the same class, whose probabilities separate the tiers.
        grower = DecisionTreeRegressor(
            maxDepth=MAX_DEPTH,
            minInstancesPerNode=MIN_LEAF_ROWS,
            maxBins=CANDIDATE_THRESHOLDS,
            weightCol="weight",
            seed=training.seed,
        )
        return cls(training.scaler, _extract_nodes(grower.fit(rows)))

    @classmethod
    def fit_many(cls, training: TrainingSet, fits: Sequence[int]) -> dict[int, Self]:
        return run_concurrently(
            training.rows.sparkSession,
            {fit: partial(cls._grow, training, fit) for fit in fits},
        )

    @property
    def expected_probability(self) -> float:
        """The output when nothing is known about a student."""
        return self.nodes[-1].probability

    def paths(self) -> Iterator[tuple[int, tuple[PathCondition, ...]]]:
        """Each leaf's node number with the steps that lead to it from the root."""
        pending: list[tuple[int, tuple[PathCondition, ...]]] = [
            (len(self.nodes) - 1, ())
        ]
        while pending:
            number, steps = pending.pop()
            node = self.nodes[number]
            if node.feature is None:
                yield number, steps
                continue
            for child in (node.right, node.left):
                step = PathCondition(
                    node.feature,
                    node.threshold,
                    child == node.left,
                    self.nodes[child].weight / node.weight,
                )
                pending.append((child, (*steps, step)))

    def predictor(self) -> Predictor:
        tables = _TreeArrays.of([self])

        def probability(features: np.ndarray) -> np.ndarray:
            rows = np.arange(len(features))
            at = np.full(len(features), tables.roots[0])
            for _ in range(MAX_DEPTH):
                at = tables.children[
                    2 * at
                    + (features[rows, tables.features[at]] > tables.thresholds[at])
                ]
            return tables.probabilities[at]

        return Predictor(probability)

    @classmethod
    def _with_leaf(cls, models: Mapping[int, Self], rows: DataFrame) -> DataFrame:
        """Add the ``_leaf`` that a row reaches, and its ``probability``, without leaving the JVM.

        The tree is walked through constant arrays. As nested conditions it would be too long a method to compile.
        """
        tables = _TreeArrays.of(models.values())
        root = (
            lookup("holdout", dict(zip(models, tables.roots, strict=True)))
            if len(models) > 1
            else tables.roots[0]
        )
        value = f"features[{numeric_array_literal(tables.features, 'INT')}[node]]"
        goes_right = (
            f"int({value} > {numeric_array_literal(tables.thresholds, 'DOUBLE')}[node])"
        )
        child = (
            f"{numeric_array_literal(tables.children, 'INT')}[2 * node + {goes_right}]"
        )
        placed = with_columns(
            rows,
            _leaf=f"aggregate(sequence(1, {MAX_DEPTH}), {root}, (node, level) -> {child})",
        )
        return with_columns(
            placed,
            probability=f"{numeric_array_literal(tables.probabilities, 'DOUBLE')}[_leaf]",
        )

    @classmethod
    def score_held_out(cls, models: Mapping[int, Self], rows: DataFrame) -> DataFrame:
        return with_prediction(cls._with_leaf(models, rows).drop("_leaf"))

    def score_with_rules(self, rows: DataFrame) -> DataFrame:
        """Score rows and add ``leaf_rule``, the conditions that lead to each one's leaf."""
        rules = {leaf: " AND ".join(map(str, steps)) for leaf, steps in self.paths()}
        rule = f"array({literal_list(rules.get(number) for number in range(len(self.nodes)))})[_leaf]"
        return with_prediction(
            with_columns(self._with_leaf({FINAL: self}, rows), leaf_rule=rule).drop(
                "_leaf"
            )
        )

    def save_parameters(self, store: Store, name: str) -> dict[str, Any]:
        return {"nodes": [node._asdict() for node in self.nodes]}

    @classmethod
    def from_parameters(
        cls, scaler: Scaler, parameters: dict[str, Any], store: Store
    ) -> Self:
        return cls(scaler, tuple(Node(**node) for node in parameters["nodes"]))
