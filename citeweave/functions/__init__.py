"""Column expressions shared by the operators."""

from citeweave.functions.text import (
    blank_to_null,
    fold_text,
    infer_type,
    normalize_label,
    trim_to_null,
)
from citeweave.functions.keys import entity_id, person_key

__all__ = [
    "blank_to_null",
    "entity_id",
    "fold_text",
    "infer_type",
    "normalize_label",
    "person_key",
    "trim_to_null",
]
