"""Merchant-category-code rule tables and the expression builder that applies them.

Two rule tables are in use and they are kept apart on purpose: the curated
transform labels a few codes with title-case groups, while the analytic views
and the prediction store use a coarser lower-case vocabulary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.parsing import mcc_number

# Curated transform: merchant category codes and the group each one maps to.
CURATED_MCC_RULES: Mapping[str, Sequence[int]] = {
    "Groceries": (5411, 5422, 5451),
    "Dining": (5812, 5813, 5814),
    "Transportation": (4111, 4121, 4131),
}
CURATED_DEFAULT = "Other"

# Analytic views and stored predictions: coarse categories by merchant category code.
COARSE_MCC_RULES: Mapping[str, Sequence[int]] = {
    "grocery": (5912, 5411),
    "transport": (4121,),
    "restaurant": (5812,),
}
COARSE_DEFAULT = "other"


def category_from_mcc(mcc, rules: Mapping[str, Sequence[int]], default: str) -> Column:
    """Label from a rule table over the code read as a whole number; ``default`` otherwise."""
    code = mcc_number(F.col(mcc) if isinstance(mcc, str) else mcc)
    expr = None
    for label, codes in rules.items():
        cond = code.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def coarse_category(mcc="mcc") -> Column:
    """grocery, transport, restaurant or other."""
    return category_from_mcc(mcc, COARSE_MCC_RULES, COARSE_DEFAULT)


def curated_category(mcc="mcc") -> Column:
    """Groceries, Dining, Transportation or Other."""
    return category_from_mcc(mcc, CURATED_MCC_RULES, CURATED_DEFAULT)
