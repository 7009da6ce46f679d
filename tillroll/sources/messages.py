"""Order messages: one JSON object per invoice line, keyed by invoice number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import finite, named_columns
from tillroll.functions.times import parse_iso_instant, format_utc_timestamp
from tillroll.sources.schemas import (
    MESSAGE_TYPES,
    SOURCE_COLUMN_NAMES,
    to_ddl,
    with_source_column_names,
)

ORDER_TOPIC = "orders"


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` into ten typed columns. Malformed messages never fail the query.

    If a payload is not exactly one JSON object, all ten columns are null. If a field is missing
    or invalid for its type, only that column is null.
    """
    # Spark's parser stops after the first JSON value. To detect trailing content, parse the payload
    # inside both an object and an array, since no trailing content is valid in both.
    envelope_json = F.expr("""concat('{"event":', payload, ',"whole":true}')""")
    # Some producers write NaN and Infinity, which should invalidate only the affected field.
    strict_json = "replace(replace(payload, 'NaN', '0'), 'Infinity', '0')"
    is_single_value = f"json_array_length(concat('[', {strict_json}, ']')) = 1"
    # Fast path: a valid object ending in its only closing brace has no trailing content, so most
    # payloads skip the second parse. Spark-specific spellings of infinity still require it.
    is_simple_object = """_envelope.flawed IS NULL AND startswith(payload, '{')
        AND octet_length(substring_index(payload, '}', 1)) + 1 = octet_length(payload)
        AND NOT contains(payload, 'INF') AND NOT contains(payload, '+Inf')"""
    is_valid = f"_envelope.whole AND ({is_simple_object} OR {is_single_value})"
    schema = f"event struct<{to_ddl(with_source_column_names(MESSAGE_TYPES))}>, whole boolean, flawed string"
    fields = {name: f"_event.{SOURCE_COLUMN_NAMES[name]}" for name in MESSAGE_TYPES}
    fields["unit_price"] = finite(fields["unit_price"])
    fields["total_amount"] = finite(fields["total_amount"])
    fields["event_time"] = parse_iso_instant(fields["event_time"])
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flawed"}
    parsed = F.from_json(envelope_json, schema, options)
    return (
        messages_df.withColumn("_envelope", parsed)
        .withColumn("_event", F.expr(f"if({is_valid}, _envelope.event, NULL)"))
        .select(*messages_df.columns, *named_columns(**fields))
    )


def encode_messages(lines_df: DataFrame) -> DataFrame:
    """Serialize invoice lines to ``message_key``, ``payload`` and ``received_at`` columns.

    ``invoice_date`` must already be parsed. It is used as the event time, so backfills populate
    the windows in which the sales occurred and reruns produce identical messages.
    """
    invoice_time = format_utc_timestamp("invoice_date", separator="T")
    exprs = {name: name for name in MESSAGE_TYPES} | {
        "invoice_date": invoice_time,
        "total_amount": "quantity * unit_price",
        "event_time": f"concat({invoice_time}, '+00:00')",
    }
    fields = ", ".join(
        f"{expr} AS {SOURCE_COLUMN_NAMES[name]}" for name, expr in exprs.items()
    )
    payload = f"to_json(struct({fields}))"
    return lines_df.select(
        *named_columns(
            message_key="invoice_no", payload=payload, received_at="invoice_date"
        )
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the ``topic_messages`` schema."""
    return records_df.select(
        *named_columns(
            topic_offset="`offset`",
            topic_partition="bigint(`partition`)",
            message_key="string(key)",
            payload="string(value)",
            received_at="`timestamp`",
        )
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_records: int | None = None,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Records that expire before being read are skipped, or fail the stream if ``fail_on_data_loss``.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_records is not None:
        options["maxOffsetsPerTrigger"] = str(max_records)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def write_to_kafka(messages_df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write messages to a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "topic": topic,
    }
    records_df = messages_df.select(*named_columns(key="message_key", value="payload"))
    records_df.write.format("kafka").options(**options).save()
