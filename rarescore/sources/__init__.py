"""Reading customer exports and writing tables and score files."""

from rarescore.sources.exports import (
    RAW_FEATURES,
    PREP_FEATURES,
    export_schema,
    read_export,
    read_table,
    check_same_features,
)
from rarescore.sources.sinks import (
    write_table,
    write_round_csvs,
    read_round_csvs,
    finished_rounds,
    write_sorted_csv,
)

__all__ = [
    "RAW_FEATURES",
    "PREP_FEATURES",
    "export_schema",
    "read_export",
    "read_table",
    "check_same_features",
    "write_table",
    "write_round_csvs",
    "read_round_csvs",
    "finished_rounds",
    "write_sorted_csv",
]
