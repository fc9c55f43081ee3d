"""Column-level functions: hour keys, text analysis and search predicates."""

from hourglass.functions import hours, matching, text

__all__ = ["hours", "matching", "text"]
