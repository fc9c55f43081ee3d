"""Intermediate tables on shared storage, and connected components over them, as the operators here use them."""

from hourglass.operators.threads import connected_components
from hourglass.session import stored

__all__ = ["connected_components", "stored"]
