"""Schemas of the post stream: the wire format, the landed Kafka records and the flat post table.

Every wire member is optional. Member names are matched exactly (case-sensitive), so the
schema spells them as producers send them. Reply, contributor and repost ids are 64-bit, the
reply screen name is text, and the author's creation time is epoch milliseconds like the post's.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import types as T

S, L, I, B, F = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.FloatType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLACE = _struct(
    ("Name", S), ("StreetAddress", S), ("CountryCode", S), ("Id", S),
    ("Country", S), ("PlaceType", S), ("URL", S), ("FullName", S),
)

# "longitude" is lower case in the wire format; a member spelt "Longitude" does not match.
GEO_POINT = _struct(("Latitude", F), ("longitude", F))

USER = _struct(
    ("Id", S), ("Name", S), ("ScreenName", S), ("Location", S), ("Description", S),
    ("ContributorsEnabled", B), ("OriginalProfileImageURL", S), ("DefaultProfileImage", B),
    ("URL", S), ("Protected", B), ("DefaultProfile", B), ("FollowersCount", I),
    ("FriendsCount", I), ("CreatedAt", L), ("FavoriteCount", I), ("UtcOffset", I),
    ("TimeZone", S), ("StatusesCount", I), ("GeoEnabled", B), ("Verified", B), ("Lang", S),
)

MENTION = _struct(("Name", S), ("Id", S), ("Text", S), ("ScreenName", S))

STATUS = _struct(
    ("CreatedAt", L), ("Id", S), ("Text", S), ("Source", S), ("Truncated", B),
    ("InReplyToStatusId", L), ("InReplyToUserId", L), ("InReplyToScreenName", S),
    ("GeoLocation", GEO_POINT), ("Place", PLACE), ("Favorited", B), ("Retweeted", B),
    ("FavoriteCount", I), ("User", USER), ("Retweet", B), ("Contributors", T.ArrayType(L)),
    ("UserMentionEntities", T.ArrayType(MENTION)), ("RetweetCount", I), ("RetweetedByMe", B),
    ("CurrentUserRetweetId", L), ("PossiblySensitive", B), ("Lang", S),
    ("WithheldInCountries", T.ArrayType(S)),
)

ENVELOPE = _struct(("payload", STATUS))

# Columns of a Kafka source DataFrame; landed topics keep exactly this layout.
KAFKA_RECORD = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", T.TimestampType()), ("timestampType", I),
)


def prune(struct: T.StructType, paths: Iterable[Sequence[str]]) -> T.StructType:
    """Keep only the members on the given paths, so the JSON reader converts nothing else."""
    wanted: dict[str, list[Sequence[str]]] = {}
    for path in paths:
        wanted.setdefault(path[0], []).append(path[1:])
    fields = []
    for field in struct.fields:
        if field.name not in wanted:
            continue
        rests = wanted[field.name]
        if any(len(rest) == 0 for rest in rests) or not isinstance(field.dataType, T.StructType):
            fields.append(field)
        else:
            fields.append(T.StructField(field.name, prune(field.dataType, rests), True))
    return T.StructType(fields)


def replace_type(struct: T.StructType, path: Sequence[str], dtype: T.DataType) -> T.StructType:
    """Return a copy of ``struct`` whose member at ``path`` is read as ``dtype``."""
    fields = []
    for field in struct.fields:
        if field.name != path[0]:
            fields.append(field)
        elif len(path) == 1:
            fields.append(T.StructField(field.name, dtype, True))
        else:
            fields.append(T.StructField(field.name, replace_type(field.dataType, path[1:], dtype), True))
    return T.StructType(fields)
