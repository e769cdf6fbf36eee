"""Column names, declared types and fixed parameters of the transaction model."""

from pyspark.sql import types as T

# The ten feature slots of the model, in the order the forest reads them.
FEATURE_COLS = [
    "transaction_type_indexed",
    "amount",
    "hour_of_day",
    "day_of_week",
    "geo_location_mismatch",
    "device_id_indexed",
    "balance_diff_orig",
    "balance_diff_dest",
    "past_transactions_count",
    "is_large_transaction",
]

# Slots the forest treats as categories (indexes into FEATURE_COLS).
CATEGORICAL_SLOTS = (0, 5)

SLOT_COLS = [f"f{i}" for i in range(len(FEATURE_COLS))]

LABEL_COL = "fraud_label"
ID_COL = "transaction_id"

# Amount above which a transaction is flagged as large (strictly greater).
LARGE_AMOUNT_LIMIT = 10000.0
# Probability above which a scored transaction raises an alert (strictly greater).
ALERT_THRESHOLD = 0.8
# Probability above which the predicted class is fraud (strictly greater).
DECISION_THRESHOLD = 0.5
# Seed text of the train/test split and the cross-validation folds.
SPLIT_SEED = 42
TRAIN_BUCKETS = 80
NUM_FOLDS = 3
# Most frequent device ids kept in the device dictionary.
DEVICE_CAP = 255
TOPIC = "transactions"

RAW_TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("origin_location", T.StringType()),
        T.StructField("destination_location", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("past_transactions_count", T.IntegerType()),
        T.StructField("fraud_label", T.IntegerType()),
        T.StructField("memo", T.StringType()),
    ]
)

# A transaction as it travels in a message or an export file: no history count.
MESSAGE_TRANSACTION = T.StructType(
    [f for f in RAW_TRANSACTION.fields if f.name != "past_transactions_count"]
)

# The columns of a record on the transactions topic.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampNTZType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("record_value", T.BinaryType()),
    ]
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_FORMAT_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
