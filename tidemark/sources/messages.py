"""Raw candle messages: validation, decoding and quarantine.

A message is valid when its payload is one JSON object whose fields have the
expected JSON types, its symbol and interval name known dimension rows
exactly, its five decimal strings are plain numbers with a consistent OHLC
shape, and its open time sits on the interval grid.  Everything runs as
column expressions (variant parsing), so validation stays inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import add_seconds

MESSAGE_SCHEMA = "msg_id bigint, topic_partition int, received_at timestamp, payload string"
PRICE = "decimal(20,10)"
VOLUME = "decimal(38,18)"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
STRING_FIELDS = ("symbol", "interval", "open", "high", "low", "close", "volume")
NUMBER_FIELDS = ("open", "high", "low", "close", "volume")


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _one_value(payload: Column) -> Column:
    """The only JSON value of a text, null if there is none or anything follows it.

    The parser stops after one value, so the text is parsed as the first element
    of an array whose second is the text's own hash.  A text cannot contain its
    hash, so one that closes the array itself, or holds more values, fails.
    """
    v = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), F.md5(payload), F.lit('"]')))
    return F.when(F.try_variant_get(v, "$[1]", "string") == F.md5(payload), F.try_variant_get(v, "$[0]", "variant"))


def classify_messages(messages: DataFrame, symbols: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every message with its decoded values and ``reason`` (null when valid).

    The interval dimension is fixed (six rows) and broadcast; the symbol
    dimension grows, so Spark picks the join from its measured size.
    """
    v = _one_value(F.col("payload"))
    parsed = messages.select(
        "msg_id", "received_at", "payload",
        F.schema_of_variant(v).alias("_shape"),
        *[_field_type(v, f).alias(f"_t_{f}") for f in (*STRING_FIELDS, "open_time", "closed")],
        *[F.try_variant_get(v, f"$.{f}", "string").alias(f"_s_{f}") for f in STRING_FIELDS],
        F.try_variant_get(v, "$.open_time", "bigint").alias("_open_ms"),
        F.try_variant_get(v, "$.closed", "boolean").alias("closed"),
    )
    sym = symbols.select(F.col("symbol_name").alias("_s_symbol"), "symbol_id")
    itv = F.broadcast(intervals.select(F.col("interval_name").alias("_s_interval"), "interval_id",
                                       F.col("seconds").alias("_seconds")))
    joined = parsed.join(sym, "_s_symbol", "left").join(itv, "_s_interval", "left")

    dec = {f: F.col(f"_s_{f}").try_cast(PRICE if f != "volume" else VOLUME) for f in NUMBER_FIELDS}
    joined = joined.select("*", *[dec[f].alias(f"_d_{f}") for f in NUMBER_FIELDS])
    o, h, l, c, vol = (F.col(f"_d_{f}") for f in NUMBER_FIELDS)

    checks = [(F.col("_shape").isNull(), "payload is not valid JSON"),
              (~F.col("_shape").startswith("OBJECT<"), "payload is not a JSON object")]
    checks += [(F.coalesce(F.col(f"_t_{f}"), F.lit("")) != "STRING", f"{f} is missing or not a string")
               for f in STRING_FIELDS]
    checks += [(F.coalesce(F.col("_t_open_time"), F.lit("")) != "BIGINT", "open_time is missing or not an integer"),
               (F.coalesce(F.col("_t_closed"), F.lit("")) != "BOOLEAN", "closed is missing or not a boolean"),
               (F.col("symbol_id").isNull(), "unknown symbol"),
               (F.col("interval_id").isNull(), "unknown interval")]
    checks += [(~F.col(f"_s_{f}").rlike(PLAIN_DECIMAL) | F.col(f"_d_{f}").isNull(), f"{f} is not a plain decimal")
               for f in NUMBER_FIELDS]
    checks += [((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), "price is not positive"),
               (vol < 0, "volume is negative"),
               (l > F.least(o, c), "low above open or close"),
               (h < F.greatest(o, c), "high below open or close"),
               (F.pmod(F.col("_open_ms"), F.col("_seconds").cast("long") * 1000) != 0, "open_time is off the interval grid")]
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(text)).otherwise(reason)

    open_time = F.timestamp_millis(F.col("_open_ms"))
    return joined.select(
        "msg_id", "received_at", "payload", reason.alias("reason"),
        "symbol_id", "interval_id",
        open_time.alias("open_time"),
        add_seconds(open_time, F.col("_seconds")).alias("close_time"),
        o.alias("open_price"), h.alias("high_price"), l.alias("low_price"), c.alias("close_price"),
        vol.alias("volume"), "closed",
    )


DECODED_COLUMNS = ("msg_id", "received_at", "symbol_id", "interval_id", "open_time", "close_time",
                   "open_price", "high_price", "low_price", "close_price", "volume", "closed")
CANDLE_COLUMNS = ("symbol_id", "interval_id", "open_time", "close_time", "open_price", "high_price",
                  "low_price", "close_price", "volume")


def decode_messages(classified: DataFrame) -> DataFrame:
    """Typed candle rows of the valid messages, in-progress updates included."""
    return classified.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def quarantine_messages(classified: DataFrame) -> DataFrame:
    """Invalid messages, unchanged, with the first failed check as reason."""
    return classified.where(F.col("reason").isNotNull()).select("msg_id", "received_at", "payload", "reason")


def earliest(rows: DataFrame, *key: str) -> DataFrame:
    """The earliest-received row of each key (ties: lowest msg_id).

    ``min`` over a struct is a partial aggregate, so a hot key is combined
    map-side before the shuffle.
    """
    rest = [c for c in rows.columns if c not in (*key, "received_at", "msg_id")]
    first = rows.groupBy(*key).agg(F.min(F.struct("received_at", "msg_id", *rest)).alias("m"))
    return first.select(*key, "m.*").select(*rows.columns)


def closed_candles(decoded: DataFrame) -> DataFrame:
    """One candle per key from its earliest-received closed message."""
    closed = decoded.where(F.col("closed")).select("received_at", "msg_id", *CANDLE_COLUMNS)
    return earliest(closed, "symbol_id", "interval_id", "open_time").select(*CANDLE_COLUMNS)


def symbol_candidates(messages: DataFrame) -> DataFrame:
    """Distinct well-formed symbol strings seen in message payloads."""
    v = _one_value(F.col("payload"))
    return (messages.select(F.when(_field_type(v, "symbol") == "STRING",
                                   F.try_variant_get(v, "$.symbol", "string")).alias("symbol_name"))
            .where(F.col("symbol_name").rlike(r"^[A-Z0-9]{2,20}\z")).distinct())


def interval_candidates(messages: DataFrame) -> DataFrame:
    """Distinct interval names in message payloads of the form 15m, 4h or 1d, known or not."""
    v = _one_value(F.col("payload"))
    name = F.when(_field_type(v, "interval") == "STRING", F.try_variant_get(v, "$.interval", "string"))
    return messages.select(name.alias("name")).where(F.col("name").rlike(r"^[1-9][0-9]*[mhd]\z")).distinct()


def kafka_messages(spark, options: dict, stream: bool = True, starting=None, ending=None):
    """Candle messages from a Kafka topic, shaped like the landed message table.

    ``options`` carries the connection settings (``kafka.bootstrap.servers``,
    ``subscribe`` ...).  As a stream it feeds the ingest jobs directly; as a
    batch with ``starting`` / ``ending`` offsets (JSON text) it replays a
    bounded range.  msg_id packs the partition into the high bits above a
    40-bit offset, so ids stay unique and ordered within a partition.  This
    needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").options(**options)
    if starting is not None:
        reader = reader.option("startingOffsets", starting)
    if ending is not None and not stream:
        reader = reader.option("endingOffsets", ending)
    raw = reader.load()
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"))
