"""Connected components, which documents and vectors share with the players' groups."""

from killboard.operators.components import connected_components

__all__ = ["connected_components"]
