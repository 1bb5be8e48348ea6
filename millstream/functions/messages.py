"""Decoding and encoding of machine event messages.

A message value is UTF-8 JSON. Anything that is not a JSON object (broken
text, text after the object, invalid UTF-8, arrays, ``null``) decodes to a row of nulls. Inside an
object, a field that is missing, null, spelled in another case or of the wrong
JSON type is null; unknown fields are ignored. Text fields keep their text
untrimmed, readings are doubles (``NaN`` kept) and ``production_count`` is a
32-bit integer. The timestamp must be ISO-8601 ``yyyy-MM-ddTHH:mm:ss[.fraction]``
with zone ``Z`` or ``+HH:MM``/``-HH:MM`` (no zone means UTC); it becomes an
instant, and any other text becomes null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.schemas import EVENT_FIELDS, EVENT_SCHEMA, PARTS, READINGS

# Accepted timestamp text: date, 'T', time with optional fraction, optional zone.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Output format for encoded timestamps: microseconds and an explicit offset.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def message_text(value: Column) -> Column:
    """The message bytes as a string, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp instant; any other text gives null.

    Text without a zone is read as UTC whatever the session zone is.
    """
    # In accepted text, only a zone ends in Z or has a sign six characters from the end.
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def of_json_type(field: Column, name: str, value: Column) -> Column:
    """``field`` unless the message holds it as another JSON type that Spark converts.

    Those are quoted NaN and infinities in readings, and booleans, objects and arrays in
    text. Only values that look like one of these are checked against the message.
    """
    quoted = message_text(value).rlike(f'"{name}"\\s*:\\s*"')
    if name in READINGS:
        special = F.isnan(field) | (F.abs(field) == F.lit(float("inf")))
        return F.when(special & quoted, None).otherwise(field)
    special = field.isin("true", "false") | field.startswith("{") | field.startswith("[")
    return F.when(special & ~quoted, None).otherwise(field)


def parsed_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``value`` and the one JSON object of each message as ``_object``.

    The object is null if the message holds anything else. It is read as the first element
    of an array whose second element names the text's hash, so that text after the object
    counts too, even if it closes the array itself. The parsed array comes out of ``explode``:
    Spark moves no filter and no expression across that, so each message is parsed once.
    """
    schema = f"array<{EVENT_SCHEMA.simpleString()[:-1]},_end:string>>"
    text = F.col("_text")
    mark = F.xxhash64(text).cast("string")
    framed = F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]'))
    columns = list(dict.fromkeys([*keep, "value"]))
    parsed = messages.select(*columns, message_text(F.col("value")).alias("_text")).select(
        *columns, mark.alias("_mark"), F.explode_outer(F.array(F.from_json(framed, schema))).alias("_parsed")
    )
    elements = F.col("_parsed")
    whole = (F.size(elements) == 2) & (F.get(elements, F.lit(1)).getField("_end") == F.col("_mark"))
    return parsed.select(*columns, F.when(whole, F.get(elements, F.lit(0))).alias("_object"))


def decode_messages(messages: DataFrame, keep: list[str] | None = None, is_object: str | None = None) -> DataFrame:
    """Flatten each message into the event fields, keeping the ``keep`` columns.

    ``is_object`` names a further column: whether the message is valid UTF-8 that holds one
    JSON object.
    """
    keep = keep or []
    fields = []
    for name in EVENT_FIELDS:
        field = F.col("_object").getField(name)
        if name == "timestamp":
            field = parse_timestamp(field)
        elif name != "production_count":
            field = of_json_type(field, name, F.col("value"))
        fields.append(field.alias(name))
    if is_object:
        fields.append(F.col("_object").isNotNull().alias(is_object))
    return parsed_messages(messages, keep).select(*keep, *fields)


def calendar_parts(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``year``, ``month``, ``day``, ``hour`` of ``ts`` in the session zone (UTC)."""
    c = F.col(ts)
    return df.withColumns(
        {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c), "hour": F.hour(c)}
    )


def hour_key(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """One sortable integer per calendar hour, e.g. 2025010114 (64-bit, any year)."""
    return year.cast("bigint") * 1000000 + month * 10000 + day * 100 + hour


def parts_hour_start() -> Column:
    """The UTC hour that the ``year, month, day, hour`` columns name; null if they name none."""
    return F.try_make_timestamp(
        *[F.col(p) for p in PARTS], F.lit(0), F.lit(0), F.lit("UTC")
    )


def encode_event(df: DataFrame) -> DataFrame:
    """Serialise the eight event fields of each row into a JSON message ``value``.

    Null fields are written as JSON null and the timestamp as ISO-8601 UTC with
    six fractional digits, so that decoding the value returns the same fields. NaN and
    infinite readings are written without quotes, as numbers.
    """
    body = F.struct(*[F.col(n) for n in EVENT_FIELDS])
    options = {
        "timestampFormat": ISO_MICROS_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
    special = f'"({"|".join(READINGS)})":"(NaN|-?Infinity)"'
    return df.select(F.regexp_replace(F.to_json(body, options), special, '"$1":$2').alias("value"))
