"""Connected components of a link table; see :mod:`tablecraft.operators.graph`."""

from tablecraft.operators.graph import connected_components

__all__ = ["connected_components"]
