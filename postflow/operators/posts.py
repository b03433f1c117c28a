"""From raw messages to the flat post table: decode, parse the envelope, flatten.

Every step is a column expression, so the same code runs over a landed table and a live stream.
The envelope is parsed with a schema pruned to the members the caller needs, which keeps JSON
conversion work proportional to the report instead of to the full wire format.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow import schema as S
from postflow.functions.text import word_count
from postflow.functions.time import event_time

# Post table column -> (path below the status, type). Wire names stay at the JSON boundary.
MEMBERS: dict[str, tuple[tuple[str, ...], T.DataType]] = {
    "post_id": (("Id",), T.StringType()),
    "created_at_ms": (("CreatedAt",), T.LongType()),
    "text": (("Text",), T.StringType()),
    "source": (("Source",), T.StringType()),
    "favorite_count": (("FavoriteCount",), T.IntegerType()),
    "is_repost": (("Retweet",), T.BooleanType()),
    "repost_count": (("RetweetCount",), T.IntegerType()),
    "user_id": (("User", "Id"), T.StringType()),
    "followers_count": (("User", "FollowersCount"), T.IntegerType()),
    "friends_count": (("User", "FriendsCount"), T.IntegerType()),
    "statuses_count": (("User", "StatusesCount"), T.IntegerType()),
    "verified": (("User", "Verified"), T.BooleanType()),
    "lang": (("Lang",), T.StringType()),
    "location": (("User", "Location"), T.StringType()),
    # Members outside the standard post table, for the jobs that need them.
    "screen_name": (("User", "ScreenName"), T.StringType()),
    "reply_to_post_id": (("InReplyToStatusId",), T.LongType()),
    "place_name": (("Place", "Name"), T.StringType()),
    "place_country": (("Place", "Country"), T.StringType()),
}

# Derived columns and the members they read.
DERIVED: dict[str, tuple[str, ...]] = {
    "mention_count": ("UserMentionEntities",),
    "mentioned_user_ids": ("UserMentionEntities",),
    "word_count": ("Text",),
    "event_time": ("CreatedAt",),
    "has_payload": ("Id",),
}

POST_COLUMNS: tuple[str, ...] = (
    "post_id", "created_at_ms", "text", "source", "favorite_count", "is_repost", "repost_count",
    "user_id", "followers_count", "friends_count", "statuses_count", "verified",
    "mention_count", "lang", "location", "word_count", "event_time",
)

BOM = "﻿"

# Strict JSON: single-quoted strings and NaN are not JSON, so such a message has no payload.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_value(value: Column | str = "value") -> Column:
    """UTF-8 text of a binary message value; invalid byte sequences become U+FFFD.

    Null stays null and an empty value gives ''. Nothing is trimmed or normalised.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def _strip_bom(text: Column) -> Column:
    return F.when(F.startswith(text, F.lit(BOM)), F.substring(text, 2, 1 << 30)).otherwise(text)


def status_schema(columns: Sequence[str]) -> T.StructType:
    """The status schema pruned to the members that ``columns`` read."""
    paths: list[tuple[str, ...]] = []
    for name in columns:
        if name in MEMBERS:
            paths.append(MEMBERS[name][0])
        elif name in DERIVED:
            paths.append(DERIVED[name])
        else:
            raise ValueError(f"unknown post column {name!r}")
    return S.prune(S.STATUS, paths)


def _doubtful(value: Column, kind: T.DataType) -> Column | None:
    """Whether a text in ``value`` may stem from a boolean, object or array; None without texts."""
    if isinstance(kind, T.StringType):
        return value.isin("true", "false") | F.startswith(value, F.lit("{")) | F.startswith(value, F.lit("["))
    if isinstance(kind, T.ArrayType):
        if _doubtful(value, kind.elementType) is None:
            return None
        return F.exists(value, lambda element: _doubtful(element, kind.elementType))
    if isinstance(kind, T.StructType):
        parts = [_doubtful(value.getField(field.name), field.dataType) for field in kind.fields]
        return reduce(or_, found) if (found := [part for part in parts if part is not None]) else None
    return None


def _without_misread_texts(value: Column, json: Column, kind: T.DataType) -> Column:
    """``value`` with null for each text that is a boolean, object or array in ``json``."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(json).rlike("^(BOOLEAN|OBJECT|ARRAY)"), None).otherwise(value)
    if isinstance(kind, T.ArrayType):
        elements = F.try_variant_get(json, "$", "array<variant>")
        return F.when(elements.isNull(), value).otherwise(
            F.zip_with(value, elements, lambda v, j: _without_misread_texts(v, j, kind.elementType))
        )
    if isinstance(kind, T.StructType):
        members = [
            _without_misread_texts(
                value.getField(field.name), F.try_variant_get(json, f"$.{field.name}", "variant"), field.dataType
            ).alias(field.name)
            for field in kind.fields
        ]
        return F.when(value.isNotNull(), F.struct(*members))
    return value


def parse_payload(text: Column, schema: T.StructType = S.STATUS) -> Column:
    """The ``payload`` struct of one JSON envelope, or null when there is none.

    A leading byte-order mark is ignored. Malformed or truncated JSON, arrays, ``{}``,
    ``{"payload": null}`` and deletion notices give null; a payload whose members have the
    wrong type keeps its other members (those members become null). The text is parsed as the
    first of two elements of an array, the second being its checksum: whatever stands behind the
    object hides the checksum or adds elements, which tells that the text is malformed.

    The JSON reader turns any value into text where text is wanted. The few messages with a text
    that looks like a boolean, object or array are read once more, with their own types.
    """
    bare = _strip_bom(text)
    checksum = F.xxhash64(bare)
    element = T.StructType([T.StructField("payload", schema), T.StructField("checksum", T.LongType())])
    envelopes = F.from_json(
        F.concat(F.lit("["), bare, F.lit(',{"checksum":'), checksum.cast("string"), F.lit("}]")), T.ArrayType(element), JSON_OPTIONS
    )

    def payload_of(found: Column) -> Column:
        payload = F.get(found, F.lit(0)).getField("payload")
        doubtful = _doubtful(payload, schema)
        if doubtful is not None:
            json = F.try_variant_get(F.try_parse_json(bare), "$.payload", "variant")
            typed = F.transform(F.array(json), lambda j: _without_misread_texts(payload, j, schema))
            payload = F.when(doubtful, F.get(typed, F.lit(0))).otherwise(payload)
        whole = (F.size(found) == 2) & (F.get(found, F.lit(1)).getField("checksum") == checksum)
        return F.when(whole, payload)

    # Inside a function of its own, the parsed array is computed once for all that reads it.
    return F.get(F.transform(F.array(envelopes), payload_of), F.lit(0))


def project_posts(
    payload: Column, columns: Sequence[str] = POST_COLUMNS
) -> list[Column]:
    """Post table columns taken from a status struct (parsed or typed)."""
    out: list[Column] = []
    for name in columns:
        if name in MEMBERS:
            path, dtype = MEMBERS[name]
            c = payload
            for member in path:
                c = c.getField(member)
            out.append(c.cast(dtype).alias(name))
        elif name == "mention_count":
            mentions = payload.getField("UserMentionEntities")
            out.append(F.when(mentions.isNotNull(), F.size(mentions)).cast("int").alias(name))
        elif name == "mentioned_user_ids":
            mentions = payload.getField("UserMentionEntities")
            out.append(F.transform(mentions, lambda m: m.getField("Id")).alias(name))
        elif name == "word_count":
            out.append(word_count(payload.getField("Text")).alias(name))
        elif name == "event_time":
            out.append(event_time(payload.getField("CreatedAt")).alias(name))
        elif name == "has_payload":
            out.append(payload.isNotNull().alias(name))
        else:
            raise ValueError(f"unknown post column {name!r}")
    return out


def flatten_messages(
    records: DataFrame,
    columns: Sequence[str] = POST_COLUMNS,
    keep: Sequence[str] = ("partition", "offset"),
    text_column: str | None = None,
) -> DataFrame:
    """The post table of a DataFrame of Kafka-shaped records, one row per record.

    ``keep`` names record columns carried through unchanged (the record's identity by
    default). Records without a payload give nulls in every post column. The payload is
    parsed once, inside a one-element ``inline``, so pushed-down filters reuse the parsed
    struct instead of parsing the JSON again.
    """
    text = F.col(text_column) if text_column else decode_value("value")
    parsed = F.array(F.struct(parse_payload(text, status_schema(columns)).alias("p")))
    staged = records.select(*keep, F.inline(parsed))
    return staged.select(*keep, *project_posts(F.col("p"), columns))


def flatten_statuses(
    statuses: DataFrame,
    payload_column: str = "payload",
    columns: Sequence[str] = POST_COLUMNS,
    keep: Sequence[str] = ("archive_seq",),
) -> DataFrame:
    """The post table of already typed statuses (an archive), without any JSON parsing."""
    return statuses.select(*keep, *project_posts(F.col(payload_column), columns))


def has_payload(records: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Whether each record's value is a JSON envelope holding a payload object."""
    payload = parse_payload(decode_value("value"), S.prune(S.STATUS, [("Id",)]))
    return records.select(*keep, F.coalesce(payload.isNotNull(), F.lit(False)).alias("has_payload"))
