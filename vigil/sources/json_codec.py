"""JSON payloads of the topics: typed decoding with a reject split, and alert encoding.

Decoding runs entirely in Spark expressions: ``from_json`` with a fixed
schema flags broken JSON and values of the wrong type or range (quoted
numbers, fractions or exponents where integers are due, integers beyond 64
bits); a variant parse of the same text checks that text fields really are
JSON strings, which ``from_json`` would otherwise coerce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vigil.functions.scalars import is_finite
from vigil.schemas import ALERT_RECORD_COLUMNS, RULE_PAYLOAD_SCHEMA, TXN_PAYLOAD_SCHEMA

CORRUPT = "_corrupt"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per topic record (partition, offset); export copies collapse."""
    return records.dropDuplicates(["topic_partition", "topic_offset"])


def payload_text(value: Column) -> Column:
    """The payload as text when it is valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(CORRUPT, StringType())])


def _is_json_text(wrapped: Column, text: Column, field: str) -> Column:
    """True unless ``field`` is present with a non-string, non-null JSON value; ``wrapped`` is the parse of ``[text]``."""
    kind = F.schema_of_variant(F.variant_get(wrapped, f"$[0].{field}", "variant"))
    # NaN and Infinity literals are not JSON, so the variant parse fails on
    # such payloads; fall back to looking at the first character of the value.
    token = F.regexp_extract(text, rf'"{field}"\s*:\s*(.)', 1)
    by_token = (token == F.lit("")) | (token == F.lit('"')) | (token == F.lit("n"))
    return F.when(wrapped.isNotNull(), F.coalesce(kind, F.lit("VOID")).isin("STRING", "VOID")).otherwise(by_token)


def _in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _is_one_value(wrapped: Column, text: Column) -> Column:
    """The text is exactly one JSON value: nothing follows it, not even another value.

    The parse of ``[text]`` tells, unless NaN or Infinity literals made it fail.
    """
    first, second = (F.variant_get(wrapped, f"$[{k}]", "variant") for k in (0, 1))
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    listed = F.size(F.from_json(_in_brackets(text), "array<string>", options)) == 1
    return F.when(wrapped.isNotNull(), first.isNotNull() & second.isNull()).otherwise(F.coalesce(listed, F.lit(False)))


def _is_quoted_nonfinite(text: Column) -> Column:
    """The amount is a text such as "NaN", which Spark would read as the number."""
    return ~is_finite(F.col("_json.amount")) & text.rlike(r'"amount"\s*:\s*"')


def with_reason(decoded: DataFrame, reason: Column) -> DataFrame:
    """Add the reject ``reason``, which is null for accepted rows.

    It is the column of a generator, since a filter on it then stays above the decoding. Spark moves a
    filter on a plain column below, and decodes each payload again for every field that its condition reads.
    """
    judged = decoded.withColumn("_reason", reason)
    return judged.select(*decoded.columns, F.explode(F.array("_reason")).alias("reason"))


def accepted_only(judged: DataFrame) -> DataFrame:
    """Rows without a reject reason.

    The one condition also reads the record's time: Spark then leaves it above a
    stream's watermark, which has to see rejected records too.
    """
    untimed = F.when(F.col("record_ts").isNull(), F.lit("accepted without a time"))
    return judged.where(F.coalesce("reason", untimed, F.lit("accepted")).startswith("accepted"))


def _payload_field(field: str) -> Column:
    """A decoded payload field."""
    return F.col(f"_json.{field}")


def _parse(records: DataFrame, schema: StructType, text_fields: list[str]) -> DataFrame:
    text = payload_text(F.col("value"))
    parsed = records.withColumn("_text", text).withColumn(
        "_json", F.from_json(F.col("_text"), _with_corrupt(schema), JSON_OPTIONS)
    ).withColumn("_wrapped", F.try_parse_json(_in_brackets(F.col("_text"))))
    types_ok = None
    for field in text_fields:
        ok = _is_json_text(F.col("_wrapped"), F.col("_text"), field)
        types_ok = ok if types_ok is None else types_ok & ok
    malformed = (
        F.col("_text").isNull()
        | F.col("_json").isNull()
        | F.col(f"_json.{CORRUPT}").isNotNull()
        | ~types_ok
        | ~_is_one_value(F.col("_wrapped"), F.col("_text"))
        | F.coalesce(_is_quoted_nonfinite(F.col("_text")), F.lit(False))
    )
    return parsed.withColumn("_malformed", malformed)


def decode_txn_json(records: DataFrame, dedupe: bool = True, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed transactions and rejected records from JSON transaction records.

    ``records`` has the topic record columns.  Accepted rows: seq (the record's
    msg_seq), id, user_id, receiver, amount, created_at, card_type.  Rejects:
    seq, topic_partition, topic_offset, value (raw) and reason.  Accepted rows
    keep topic_partition and topic_offset when ``dedupe`` is off (streams,
    where copies are dropped downstream without unbounded state), and the record
    columns named in ``keep``.
    """
    parsed = _parse(dedupe_records(records) if dedupe else records, TXN_PAYLOAD_SCHEMA, ["card_type"])
    missing = _payload_field("user_id").isNull() | _payload_field("card_type").isNull() | _payload_field("amount").isNull() | _payload_field("created_at").isNull()
    reason = (
        F.when(F.col("_malformed"), "malformed")
        .when(missing, "missing_field")
        .when(~is_finite(_payload_field("amount")), "nonfinite_amount")
    )
    judged = with_reason(parsed, reason)
    position = [] if dedupe else ["topic_partition", "topic_offset"]
    accepted = accepted_only(judged).select(
        F.col("msg_seq").alias("seq"),
        *[_payload_field(c).alias(c) for c in ["id", "user_id", "receiver", "amount", "created_at", "card_type"]],
        *position,
        *keep,
    )
    rejected = judged.where(F.col("reason").isNotNull()).select(
        F.col("msg_seq").alias("seq"), "topic_partition", "topic_offset", "value", "reason"
    )
    return accepted, rejected


def decode_rule_json(records: DataFrame, dedupe: bool = True, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed rule changes and rejected records from JSON rule records.

    A missing or null ``type`` is kept as null (it later means the mean).
    Accepted rows also have the record columns named in ``keep``.
    """
    parsed = _parse(dedupe_records(records) if dedupe else records, RULE_PAYLOAD_SCHEMA, ["type", "card_type"])
    missing = _payload_field("amount").isNull() | _payload_field("duration").isNull() | _payload_field("card_type").isNull()
    reason = (
        F.when(F.col("_malformed"), "malformed")
        .when(missing, "missing_field")
        .when(~is_finite(_payload_field("amount")), "nonfinite_amount")
        .when(_payload_field("duration") < 0, "negative_duration")
    )
    judged = with_reason(parsed, reason)
    position = [] if dedupe else ["topic_partition", "topic_offset"]
    accepted = accepted_only(judged).select(
        F.col("msg_seq").alias("seq"),
        *[_payload_field(c).alias(c) for c in ["type", "amount", "duration", "card_type"]],
        *position,
        *keep,
    )
    rejected = judged.where(F.col("reason").isNotNull()).select(
        F.col("msg_seq").alias("seq"), "topic_partition", "topic_offset", "value", "reason"
    )
    return accepted, rejected


def unquote_numbers(value: Column, whole: Sequence[str], any_number: Sequence[str]) -> Column:
    """The payload with numbers sent as text turned into numbers.

    A text counts if all of it is a JSON number: an integer in the fields ``whole``, any in ``any_number``.
    """
    integer = r"-?(?:0|[1-9][0-9]*)"
    text = payload_text(value)
    for fields, number in ((whole, integer), (any_number, integer + r"(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?")):
        text = F.regexp_replace(text, rf'("(?:{"|".join(fields)})"\s*:\s*)"({number})"', "$1$2")
    return text.cast("binary")


def write_alert_lines(alerts: DataFrame, path: str) -> None:
    """Write the alerts' payloads to a folder of text files, one JSON object on each line."""
    encode_alert_json(alerts).select("payload").write.mode("overwrite").text(path)


def encode_alert_json(alerts: DataFrame) -> DataFrame:
    """seq and the JSON payload of each alert's five published fields.

    Null fields are written as JSON null rather than omitted; text is escaped
    so that parsing returns the same strings.
    """
    payload = F.to_json(F.struct(*ALERT_RECORD_COLUMNS), {"ignoreNullFields": "false"})
    return alerts.select("seq", payload.alias("payload"))
