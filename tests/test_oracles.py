"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

import pytest

from oracle import assert_same
from rarescore.jobs import checks, duplicates, features, sampling

CASES = [
    (sampling.training_class_balance, sampling.CLASS_BALANCE_SQL),
    (sampling.training_label_index, sampling.INDEX_LABELS_SQL),
    (duplicates.duplicate_profile_groups, duplicates.DUPLICATE_GROUPS_SQL),
    (duplicates.resolved_profile_labels, duplicates.RESOLVE_LABELS_SQL),
    (duplicates.conflicting_profiles, duplicates.CONFLICTING_LABEL_GROUPS_SQL),
    (duplicates.profile_size_histogram, duplicates.DUPLICATE_GROUP_SIZES_SQL),
    (duplicates.deduplicated_class_balance, duplicates.CLASS_BALANCE_DEDUPLICATED_SQL),
    (duplicates.deduplicated_training_table, duplicates.DEDUPLICATE_TRAINING_SQL),
    (duplicates.scoring_profiles_seen_in_training, duplicates.SEEN_PROFILES_SQL),
    (checks.repeated_export_rows, checks.REPEATED_ROWS_SQL),
    (checks.clashing_ids, checks.SPLIT_ID_OVERLAP_SQL),
    (checks.region_code_counts, checks.REGION_VALUE_COUNTS_SQL),
    (checks.marker_values, checks.MARKER_VALUE_REPORT_SQL),
    (checks.training_feature_profile, checks.FEATURE_PROFILE_SQL),
    (checks.export_rule_counts, checks.VALIDATE_EXPORTS_SQL),
    (checks.quarantined_rows, checks.QUARANTINE_BAD_ROWS_SQL),
    (features.raw_feature_variances, features.FEATURE_VARIANCES_SQL),
    (features.constant_feature_choices, features.DROP_CONSTANT_FEATURES_SQL),
    (features.variance_duplicate_choices, features.DROP_DUPLICATE_FEATURES_SQL),
    (features.derived_feature_choices, features.SELECTED_FEATURE_LIST_SQL),
    (features.log_amounts, features.LOG_AMOUNT_SQL),
    (features.repaired_region_codes, features.REPLACE_SENTINEL_SQL),
    (features.row_zero_counts, features.COUNT_ZEROS_SQL),
    (features.zero_count_distribution, features.ZERO_COUNT_HISTOGRAM_SQL),
    (features.stacked_exports, features.STACK_SPLITS_SQL),
    (features.prep_scaled_values, features.SCALE_FEATURES_SQL),
    (features.prep_standardized_values, features.STANDARDIZE_FEATURES_SQL),
    (features.export_feature_drift, features.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), sql, folder)
