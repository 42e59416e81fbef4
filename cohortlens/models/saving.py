"""Model persistence: one JSON document per model with its encoding, scaler, parameters, tier thresholds and lineage."""

import uuid
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from cohortlens.functions.risk import DEFAULT_THRESHOLDS, TierThresholds
from cohortlens.models.classifier import Classifier
from cohortlens.models.encoding import (
    FEATURES,
    STANDARD_CODES,
    STANDARD_ENCODING,
    Encoding,
    with_features,
)
from cohortlens.models.knn import NearestNeighbours
from cohortlens.models.lineage import Lineage
from cohortlens.models.naive_bayes import NaiveBayes
from cohortlens.models.network import NeuralNetwork
from cohortlens.models.scaling import Scaler
from cohortlens.models.svm import RbfSvm
from cohortlens.models.tree import DecisionTree
from cohortlens.schemas import CATEGORY_CODES
from cohortlens.sources.store import Store

CLASSIFIER_TYPES: dict[str, type[Classifier]] = {
    model_cls.name: model_cls
    for model_cls in (
        NearestNeighbours,
        NaiveBayes,
        DecisionTree,
        RbfSvm,
        NeuralNetwork,
    )
}

# The model that scoring jobs load.
BEST_MODEL = "best_model"


@dataclass(frozen=True)
class SavedModel:
    """A classifier with the category encoding it was trained on and its risk tier thresholds (``cuts``).

    ``lineage`` identifies the rows it was fitted on. Rankings, metrics and summaries
    produced for this specific model are stored with its ``marker``.
    """

    classifier: Classifier
    encoding: Encoding = STANDARD_ENCODING
    cuts: TierThresholds = DEFAULT_THRESHOLDS
    lineage: Lineage | None = None
    model_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def marker(self) -> str:
        return model_marker(self.model_id)

    def score(self, students: DataFrame) -> DataFrame:
        """Add ``features``, ``probability`` and ``predicted`` to complete student rows."""
        return self.classifier.score(with_features(students, self.encoding))


def model_marker(model_id: str) -> str:
    return f"_MODEL_{model_id}"


def get_model_output_name(model_name: str) -> str:
    """Where a kind of model is saved: ``Decision Tree`` as ``model_decision_tree``."""
    return "model_" + model_name.lower().replace(" ", "_")


def _save_encoding(store: Store, name: str, encoding: Encoding) -> dict[str, Any]:
    if encoding.learned is None:
        return {
            "standard": {
                feature: asdict(codes) for feature, codes in STANDARD_CODES.items()
            }
        }
    store.write_table(f"{name}_codes", encoding.learned)
    return {
        "learned": store.relative(store.path(f"{name}_codes")),
        "fallbacks": encoding.fallbacks,
    }


def _load_encoding(store: Store, document: dict[str, Any]) -> Encoding:
    if "learned" not in document:
        return STANDARD_ENCODING
    codes_df = store.spark.read.schema(CATEGORY_CODES).parquet(
        f"{store.root}/{document['learned']}"
    )
    return Encoding(codes_df, document["fallbacks"])


def save_model(
    store: Store, model: SavedModel | Classifier, name: str | None = None
) -> SavedModel:
    """Save a model and return it reloaded from the store. ``name`` defaults to the model type's output name."""
    model = model if isinstance(model, SavedModel) else SavedModel(model)
    name = name or get_model_output_name(model.classifier.name)
    document = {
        "model_name": model.classifier.name,
        "model_id": model.model_id,
        "features": FEATURES,
        "encoding": _save_encoding(store, name, model.encoding),
        "scaler": model.classifier.scaler.to_document(),
        "parameters": model.classifier.save_parameters(store, name),
        "cuts": asdict(model.cuts),
        "lineage": model.lineage and model.lineage.to_document(store),
    }
    store.write_document(name, document)
    return load_model(store, name)


def promote_model(store: Store, model_name: str) -> None:
    """Deploy the saved model of the given type, so that scoring jobs load it."""
    store.write_document(
        BEST_MODEL, store.read_document(get_model_output_name(model_name))
    )


def save_tier_thresholds(store: Store, cuts: TierThresholds) -> None:
    """Update the deployed model's tier thresholds. The model id is unchanged, so its feature ranking stays valid."""
    store.write_document(
        BEST_MODEL, store.read_document(BEST_MODEL) | {"cuts": asdict(cuts)}
    )


def load_model(
    store: Store, name: str = BEST_MODEL, cuts: TierThresholds | None = None
) -> SavedModel:
    """Load a saved model, optionally overriding its tier thresholds. Raises ``MissingOutputError`` if none exists."""
    return model_from_document(store, store.read_document(name), cuts)


def model_from_document(
    store: Store, document: dict[str, Any], cuts: TierThresholds | None = None
) -> SavedModel:
    if tuple(document["features"]) != FEATURES or "model_id" not in document:
        raise ValueError(
            f"A model in {store.root} was saved by an earlier version; train it again."
        )
    scaler = Scaler.from_document(document["scaler"])
    return SavedModel(
        CLASSIFIER_TYPES[document["model_name"]].from_parameters(
            scaler, document["parameters"], store
        ),
        _load_encoding(store, document["encoding"]),
        cuts or TierThresholds(**document["cuts"]),
        document.get("lineage") and Lineage.from_document(store, document["lineage"]),
        document["model_id"],
    )
