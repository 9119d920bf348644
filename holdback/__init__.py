"""Withholding-tax reporting over a general ledger, built on Spark.

Every batch job is a function ``job(spark, source, settings)`` that returns a DataFrame. ``source``
is either the directory containing the ledger's Parquet tables or a :class:`Ledger` of DataFrames.
"""

from holdback.settings import DEFAULTS, Merge, PayablesCompany, Settings
from holdback.sources.ledger import Ledger

__all__ = ["DEFAULTS", "Ledger", "Merge", "PayablesCompany", "Settings"]
