"""Column-level building blocks: value kinds, strict JSON checks and surrogate ids."""

from shredkit.functions.ids import row_id
from shredkit.functions.values import PLAIN, TYPED, field, values_for

__all__ = ["PLAIN", "TYPED", "field", "row_id", "values_for"]
