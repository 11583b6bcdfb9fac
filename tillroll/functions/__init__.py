"""Scalar column derivations used by the reports, all built-in Spark expressions."""

from tillroll.functions.columns import (
    age_in_months,
    percent_of,
    subcategory,
    utc_wall_clock,
    whole_units,
)

__all__ = ["age_in_months", "percent_of", "subcategory", "utc_wall_clock", "whole_units"]
