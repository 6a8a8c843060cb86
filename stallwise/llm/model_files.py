"""Save and load trained corpus models so they can be applied to other corpora without retraining.

Each model is one NumPy archive of named arrays. Nothing is pickled, so loading a file runs no code.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from typing import Any, get_origin, get_type_hints

import numpy as np

from stallwise.sources.folders import Folder


def save_model(model: Any, folder: Folder, name: str) -> None:
    """Save a language, quality or toxicity model, or a skip-chain CRF, as ``NAME.npz``."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, kind=type(model).__name__, **dict(_flatten_to_arrays(model, "model"))
    )
    folder.write_bytes(f"{name}.npz", buffer.getvalue())


def load_model[M](model_type: type[M], folder: Folder, name: str) -> M:
    """Load a model written by :func:`save_model`, raising ``ValueError`` on a type mismatch."""
    with np.load(
        io.BytesIO(folder.read_bytes(f"{name}.npz")), allow_pickle=False
    ) as arrays:
        if arrays["kind"] != model_type.__name__:
            raise ValueError(
                f"{name} is a {arrays['kind']}, not a {model_type.__name__}"
            )
        return _restore_from_arrays(model_type, arrays, "model")


def _flatten_to_arrays(value: Any, path: str) -> Iterator[tuple[str, np.ndarray]]:
    fields = get_type_hints(type(value))
    if not fields:
        yield path, np.asarray(value)
    for field in fields:
        yield from _flatten_to_arrays(getattr(value, field), f"{path}.{field}")


def _restore_from_arrays(
    value_type: Any, arrays: Mapping[str, np.ndarray], path: str
) -> Any:
    if value_type is np.ndarray:
        return arrays[path]
    if value_type is float:
        return float(arrays[path])
    if get_origin(value_type) is tuple:
        return tuple(arrays[path].tolist())
    fields = get_type_hints(value_type).items()
    return value_type(
        *(
            _restore_from_arrays(field_type, arrays, f"{path}.{field}")
            for field, field_type in fields
        )
    )
