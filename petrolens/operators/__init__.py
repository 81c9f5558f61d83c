"""DataFrame -> DataFrame operators shared by the jobs."""

from petrolens.operators.dedup import distinct_rows, keep_first
from petrolens.operators.graph import label_components
from petrolens.operators.joins import join_reference
from petrolens.operators.projection import project_fields, rename_columns
from petrolens.operators.quality import null_audit
from petrolens.operators.series import (
    date_gaps,
    fill_forward_days,
    interpolate_years,
    rank_descending,
    rank_descending_spread,
    top_k_per_group,
    trailing_days_mean,
    with_previous,
    with_series_mean,
)

__all__ = [
    "date_gaps",
    "distinct_rows",
    "fill_forward_days",
    "interpolate_years",
    "join_reference",
    "keep_first",
    "label_components",
    "null_audit",
    "project_fields",
    "rank_descending",
    "rank_descending_spread",
    "rename_columns",
    "top_k_per_group",
    "trailing_days_mean",
    "with_previous",
    "with_series_mean",
]
