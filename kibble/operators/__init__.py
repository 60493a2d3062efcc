"""Relational building blocks that Spark lacks as single calls, expressed with DataFrame ops."""

from kibble.operators.checks import null_count, orphan_report, unique_violations
from kibble.operators.keys import assign_dense_keys
from kibble.operators.prefix import prefix_sum
from kibble.operators.ranking import rows_at_extreme, top_k, top_k_per_group
from kibble.operators.series import change_from_previous
from kibble.operators.stats import least_squares, pearson
from kibble.operators.survivor import keep_first

__all__ = [
    "assign_dense_keys",
    "change_from_previous",
    "keep_first",
    "least_squares",
    "null_count",
    "orphan_report",
    "pearson",
    "prefix_sum",
    "rows_at_extreme",
    "top_k",
    "top_k_per_group",
    "unique_violations",
]
