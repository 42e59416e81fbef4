"""Model deployment history and rollback.

Every version of the store's best model stays readable and references its own encoding, parameters and fitted rows.
The deployment history therefore needs no separate table, and a rollback needs no retraining.
"""

from itertools import groupby
from operator import itemgetter
from typing import Any

from cohortlens.models.saving import (
    BEST_MODEL,
    SavedModel,
    load_model,
    model_from_document,
)
from cohortlens.sources.store import Store


def _terms(store: Store) -> list[dict[str, Any]]:
    """Return the latest document of each deployment, oldest first. A threshold update is not a new deployment."""
    newest_first = groupby(store.read_documents(BEST_MODEL), itemgetter("model_id"))
    return [next(documents) for _, documents in newest_first][::-1]


def load_deployment_history(store: Store) -> list[SavedModel]:
    """Load each deployment's model with its final thresholds, oldest first. A redeployed model appears again."""
    return [model_from_document(store, document) for document in _terms(store)]


def get_previous_model_id(store: Store) -> str:
    """Return the id of the model that the current one replaced when it was first deployed.

    Using the first deployment ensures that a second rollback never restores the model just rolled back.
    """
    model_ids = [document["model_id"] for document in _terms(store)]
    first_deployment_idx = model_ids.index(model_ids[-1])
    if not first_deployment_idx:
        raise ValueError(
            f"The model in service in {store.root} is the first one; there is none to go back to."
        )
    return model_ids[first_deployment_idx - 1]


def redeploy_model(store: Store, model_id: str) -> SavedModel:
    """Redeploy a previously deployed model with its most recent scaler, encoding and thresholds."""
    documents_by_id = {document["model_id"]: document for document in _terms(store)}
    if model_id not in documents_by_id:
        raise ValueError(
            f"No model '{model_id}' has served in {store.root}; choose among {list(documents_by_id)}."
        )
    store.write_document(BEST_MODEL, documents_by_id[model_id])
    return load_model(store)
