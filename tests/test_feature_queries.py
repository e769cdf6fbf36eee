"""Feature, dictionary, assembly and split queries against their expected SQL."""

import pytest

from oracle import assert_same
from txrisk.plans import features as q

CASES = [
    ("hour_of_day", q.HOUR_OF_DAY_SQL),
    ("day_of_week", q.DAY_OF_WEEK_SQL),
    ("origin_balance_delta", q.ORIGIN_BALANCE_DELTA_SQL),
    ("dest_balance_delta", q.DEST_BALANCE_DELTA_SQL),
    ("location_mismatch", q.LOCATION_MISMATCH_SQL),
    ("large_amount_flag", q.LARGE_AMOUNT_FLAG_SQL),
    ("history_count_default", q.HISTORY_COUNT_DEFAULT_SQL),
    ("row_features", q.ROW_FEATURES_SQL),
    ("type_dictionary", q.TYPE_DICTIONARY_SQL),
    ("device_dictionary", q.DEVICE_DICTIONARY_SQL),
    ("category_encode", q.CATEGORY_ENCODE_SQL),
    ("dictionary_reload", q.DICTIONARY_RELOAD_SQL),
    ("feature_table", q.FEATURE_TABLE_SQL),
    ("prepare_features", q.PREPARE_FEATURES_SQL),
    ("feature_vector", q.FEATURE_VECTOR_SQL),
    ("training_set", q.TRAINING_SET_SQL),
    ("assemble_training_set", q.ASSEMBLE_TRAINING_SET_SQL),
    ("reject_unusable_rows", q.REJECT_UNUSABLE_ROWS_SQL),
    ("train_test_split", q.TRAIN_TEST_SPLIT_SQL),
    ("fold_assignment", q.FOLD_ASSIGNMENT_SQL),
    ("class_balance", q.CLASS_BALANCE_SQL),
    ("reject_reason_counts", q.REJECT_REASON_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, name, sql):
    assert_same(getattr(q, name)(spark, data_dir), data_dir, sql)
