"""Column expressions used by the operators.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from rarescore.functions.columns import (
    as_double,
    log_amount,
    replace_sentinel,
    zero_count,
    any_null,
    any_nan,
    bad_row_reason,
    clean_value,
    is_negative_zero,
    numeric_equal,
    fractional,
)
from rarescore.functions.sampling import (
    poisson_cdf,
    keyed_uniform,
    poisson_count,
)

__all__ = [
    "as_double",
    "log_amount",
    "replace_sentinel",
    "zero_count",
    "any_null",
    "any_nan",
    "bad_row_reason",
    "clean_value",
    "is_negative_zero",
    "numeric_equal",
    "fractional",
    "poisson_cdf",
    "keyed_uniform",
    "poisson_count",
]
