"""paddock: clean, type, profile and publish multi-table CSV deliveries with Spark.

The most used entry points are re-exported here; everything else lives in
``paddock.functions``, ``paddock.sources``, ``paddock.operators``,
``paddock.plans`` and ``paddock.streaming``.
"""

from paddock.functions import (
    as_date,
    as_double,
    as_int,
    as_timestamp,
    clock_to_timestamp,
    elapsed_millis,
    normalize_nulls,
)
from paddock.operators.conform import clean_and_conform, conform, conform_dataset
from paddock.operators.contracts import contract, shipped_contracts
from paddock.operators.profile import null_profile, validate_dataset
from paddock.operators.sinks import publish, write_table
from paddock.plans.snapshots import refresh
from paddock.sources.archives import load_archives
from paddock.sources.csv import load_dataset, read_csv

__version__ = "0.1.0"

__all__ = [
    "as_date",
    "as_double",
    "as_int",
    "as_timestamp",
    "clean_and_conform",
    "clock_to_timestamp",
    "conform",
    "conform_dataset",
    "contract",
    "elapsed_millis",
    "load_archives",
    "load_dataset",
    "normalize_nulls",
    "null_profile",
    "publish",
    "read_csv",
    "refresh",
    "shipped_contracts",
    "validate_dataset",
    "write_table",
]
