"""Message topic records.

A record has ``topic``, ``partition``, ``offset``, the broker time
``kafka_ts``, a ``key`` and a UTF-8 JSON ``value``.  The same functions serve
batch reads of landed records and streaming reads of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.ids import MESSAGE_ID_PADDING, parse_id

# Fields read from the JSON payload.  Ids may be JSON strings or numbers; a
# string field keeps a number's text, so both parse the same way.
PAYLOAD_SCHEMA = "array<struct<sender: STRING, receiver: STRING, message: STRING, closed: STRING>>"
CLOSING = ',{"closed":"yes"}]'
RECORD_KEY = ["topic", "partition", "offset"]


def parse_records(records: DataFrame) -> DataFrame:
    """Valid messages of topic records, one row per input record.

    A record is kept when its value is a JSON object with non-NULL sender,
    receiver and message, and both ids are 64-bit base-10 integers.  The
    message time is the broker's record time; payload time and flag fields
    are ignored.  Duplicates are not removed here (see ``distinct_records``).
    """
    # Values that are not valid UTF-8 text cannot hold a JSON object.
    text = F.try_validate_utf8(F.col("value").cast("string"))
    # The JSON reader stops after the first value.  Read as the first of exactly two
    # array elements, a value with anything but white space around it is rejected.
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(CLOSING)), PAYLOAD_SCHEMA,
                        {"allowSingleQuotes": "false"})
    parsed = records.select(
        "topic", "partition", "offset",
        F.col("kafka_ts").alias("timestamp"),
        parts.alias("parts"))
    return (parsed
            .filter((F.size("parts") == 2) & (F.element_at("parts", -1)["closed"] == "yes"))
            .withColumn("p", F.col("parts")[0])
            .select("topic", "partition", "offset",
                    parse_id(F.col("p.sender"), MESSAGE_ID_PADDING).alias("sender"),
                    parse_id(F.col("p.receiver"), MESSAGE_ID_PADDING).alias("receiver"),
                    F.col("p.message").alias("message"),
                    "timestamp")
            .filter(F.col("sender").isNotNull() & F.col("receiver").isNotNull()
                    & F.col("message").isNotNull()))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a record landed twice counts once.

    Copies of a record are identical, so this runs on the raw records before
    parsing.  The dedup is a partial aggregate: copies collapse on the map
    side, so even a record landed very many times never sends its copies
    through one task, and the JSON parsing and flagging after the shuffle
    run spread over all tasks.  Producer retries get new offsets and stay
    separate messages.
    """
    return records.dropDuplicates(RECORD_KEY)
