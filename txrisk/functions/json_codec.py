"""JSON codecs for transactions travelling as messages.

Encoding writes one JSON object per row with every column as a key; nulls
are written as JSON null and NaN numbers as null too, so every message is
standard JSON.  Times use microsecond text.

Decoding is lenient about what producers send and strict about types.  The
payload is first parsed with every field as text (Spark keeps the text of
any token), then each field is typed here: integer ids written with a
trailing '.0' become integers, the missing-cell token NaN becomes NaN in a
number and null in a text field, and anything that does not read as its type
marks the record corrupt.  Invalid UTF-8 and malformed JSON are corrupt; a
null payload is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schema import MESSAGE_TRANSACTION, TIME_FORMAT_MICROS

_NUMBER = r'^"?-?\d+(\.\d+)?([eE][+-]?\d+)?"?$'
_NAN_TEXTS = ("NaN", '"NaN"')
_SPECIAL_NUMBERS = {'"NaN"': "NaN", '"Infinity"': "Infinity", '"-Infinity"': "-Infinity"}


def encode_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object text with one key per column (nulls kept, NaN written as null)."""
    fields = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(f.name))
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT_MICROS},
    )


def payload_text(value: str | Column = "record_value") -> Column:
    """The payload as text, invalid UTF-8 bytes replaced by U+FFFD; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


#: Field of the object that follows each payload while it is read.
_END = "_end_of_payload"


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _missing(text: Column) -> Column:
    return text.isNull() | text.isin(*_NAN_TEXTS)


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, conversion failed) of one field's text."""
    if isinstance(data_type, T.StringType):
        return F.when(~_missing(text), text), F.lit(False)
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        # exact decimal first, so '100040000001.0' and '1.00040000001E11' read as integers
        number = F.when(~_missing(text) & text.rlike(_NUMBER), text.try_cast("decimal(38, 18)"))
        value = F.when(number == F.floor(number), number).try_cast(data_type)
        return value, ~_missing(text) & value.isNull()
    if isinstance(data_type, T.DoubleType):
        unquoted = text
        for quoted, plain in _SPECIAL_NUMBERS.items():
            unquoted = F.when(text == quoted, F.lit(plain)).otherwise(unquoted)
        special = unquoted.isin("NaN", *_SPECIAL_NUMBERS.values())
        value = F.when(special | unquoted.rlike(_NUMBER), unquoted.try_cast("double"))
        return value, text.isNotNull() & value.isNull()
    if isinstance(data_type, T.TimestampNTZType):
        pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
        value = F.when(~_missing(text) & text.rlike(pattern), text.try_cast("timestamp_ntz"))
        return value, ~_missing(text) & value.isNull()
    raise TypeError(f"no JSON reading for {data_type}")


def decode(df: DataFrame, value: str = "record_value",
           schema: T.StructType = MESSAGE_TRANSACTION) -> DataFrame:
    """Add the typed fields of ``schema`` and a ``status`` ('ok', 'corrupt', 'empty')."""
    raw = F.col(value)
    text = raw.cast("string")
    valid = F.is_valid_utf8(text)
    # Read as the first element of an array that a marker ends: text after the object
    # hides the marker, and a second object moves it.
    parsed = F.from_json(
        F.when(valid, F.concat(F.lit("["), text, F.lit(f', {{"{_END}": "{_END}"}}]'))),
        T.ArrayType(_text_schema(schema).add(_END, T.StringType())),
        {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"},
    )
    staged = df.withColumn("_all", parsed).select(
        *df.columns,
        F.when((F.size("_all") == 2) & (F.get("_all", F.lit(1))[_END] == _END), F.get("_all", F.lit(0))).alias("_j"),
    )
    # Typed values and their failure flags become columns first, so the status
    # test reads them instead of repeating every conversion (keeping the
    # generated code small enough to stay inside whole-stage code generation).
    typed = []
    for i, f in enumerate(schema.fields):
        v, bad = _typed(F.col(f"_j.`{f.name}`"), f.dataType)
        typed += [v.alias(f"_v{i}"), F.coalesce(bad, F.lit(False)).alias(f"_b{i}")]
    staged = staged.select(*df.columns, "_j", *typed)
    any_bad = F.lit(False)
    for i in range(len(schema.fields)):
        any_bad = any_bad | F.col(f"_b{i}")
    status = (
        F.when(raw.isNull(), F.lit("empty"))
        .when(~valid | F.col("_j").isNull() | any_bad, F.lit("corrupt"))
        .otherwise(F.lit("ok"))
    )
    staged = staged.withColumn("status", status)
    ok = F.col("status") == "ok"
    record = F.struct(
        *[F.when(ok, F.col(f"_v{i}")).alias(f.name) for i, f in enumerate(schema.fields)],
        F.col("status"),
    )
    # The typed fields leave through a generator (one struct, inlined).  A
    # filter on them cannot be pushed below a generator, so later filters on
    # decoded fields do not copy the whole JSON parse into every predicate.
    return staged.select(*df.columns, F.inline(F.array(record)))
