"""Build current state, history and point-in-time views from an at-least-once CDC log on Spark."""

from changefold.functions.keys import surrogate_key
from changefold.operators.apply import apply_changes, current_state
from changefold.operators.as_of import state_as_of
from changefold.operators.dedupe import dedupe_changes
from changefold.operators.keyed import upsert
from changefold.sinks.warehouse import Warehouse

__all__ = [
    "Warehouse",
    "apply_changes",
    "current_state",
    "dedupe_changes",
    "state_as_of",
    "surrogate_key",
    "upsert",
]
