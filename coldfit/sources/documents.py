"""Serialize fitted models as plain JSON, so they can be inspected, compared and loaded without executing code."""

from __future__ import annotations

import dataclasses
import math
import typing
from typing import Any, TypeVar

import numpy as np

Model = TypeVar("Model")


def to_document(value: Any) -> Any:
    """Convert a dataclass of numbers, strings, arrays and nested dataclasses to JSON data. NaN becomes null."""
    if dataclasses.is_dataclass(value):
        content = {
            field.name: to_document(getattr(value, field.name))
            for field in dataclasses.fields(value)
        }
        return {"kind": type(value).__name__, **content}
    if isinstance(value, (np.ndarray, np.generic)):
        return to_document(value.tolist())
    if isinstance(value, (list, tuple)):
        return [to_document(item) for item in value]
    if isinstance(value, dict):
        return {name: to_document(item) for name, item in value.items()}
    return None if isinstance(value, float) and math.isnan(value) else value


def from_document(target_type: type[Model], document: Any) -> Model:
    """Deserialize the output of :func:`to_document` using the type hints of ``target_type``."""
    if dataclasses.is_dataclass(target_type):
        if document.get("kind") != target_type.__name__:
            raise ValueError(
                f"Expected a saved {target_type.__name__}, found {document.get('kind')}."
            )
        hints = typing.get_type_hints(target_type)
        return target_type(
            **{
                name: from_document(hint, document[name])
                for name, hint in hints.items()
                if name in document
            }
        )
    if target_type is np.ndarray:
        return np.array(document, dtype=float)
    if typing.get_origin(target_type) is tuple:
        return tuple(
            from_document(typing.get_args(target_type)[0], item) for item in document
        )
    return math.nan if target_type is float and document is None else document
