"""Re-score software vulnerabilities based on public evidence of exploitation, using Apache Spark."""

from vulnsift.errors import EmptyFeedError
from vulnsift.policy import Policy

__all__ = ["EmptyFeedError", "Policy"]
