"""Column roles of a customer export.

An export has an id column, numeric feature columns in export order and, for
labelled exports, a 0/1 label column.  Two feature columns have a special role:
a money amount that is modelled in log space, and a region code whose unknown
marker is replaced by a fixed code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ExportSpec:
    """Names and constants that the preparation steps need.

    ``sentinel`` is the value that marks an unknown region code and
    ``sentinel_value`` the code that replaces it (the most common region).
    """

    id_col: str = "id"
    label_col: str = "target"
    amount_col: str = "var38"
    region_col: str = "var3"
    sentinel: int = -999999
    sentinel_value: float = 2.0
    positive: int = 1
    seed: int = 42

    def features(self, df: DataFrame) -> list[str]:
        """Every column except the id and the label, in table order."""
        skip = {self.id_col, self.label_col}
        return [c for c in df.columns if c not in skip]


DEFAULT_SPEC = ExportSpec()
