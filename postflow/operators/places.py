"""Known places in free-text profile locations.

A location is folded (compatibility forms, case and blanks made alike) and cut into the stretches
that start and end at a word's edge. Those meet the known places in a join, so it doesn't matter how
many places there are.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold(text: str) -> str:
    """``text`` in Unicode NFKC and lower case, with single blanks and none at the ends."""
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


def stretches(text: str, longest: int) -> list[tuple[int, str]]:
    """(start, stretch) of up to ``longest`` characters with no letter or digit next to either end."""
    inner = [c.isalpha() or c.isdigit() for c in text]
    edges = range(len(text) + 1)
    starts = [i for i in edges if i == 0 or not inner[i - 1]]
    ends = [i for i in edges if i == len(text) or not inner[i]]
    found, first = [], 0
    for start in starts:
        while first < len(ends) and ends[first] <= start:
            first += 1
        for end in ends[first:]:
            if end - start > longest:
                break
            found.append((start, text[start:end]))
    return found


@F.pandas_udf(T.StringType())
def folded(texts: pd.Series) -> pd.Series:
    return texts.map(fold, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("place", T.StringType())])))
def place_candidates(texts: pd.Series, longest: pd.Series) -> pd.Series:
    return pd.Series([
        [{"start": start, "place": part} for start, part in stretches(fold(text), size)]
        for text, size in zip(texts, longest, strict=True)
    ])


def resolve_locations(locations: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct ``location`` with its number of ``posts`` and the known ``place`` it names.

    ``names`` holds the place names in ``name``. Of several places in a location the longest counts,
    then the first. A location without one has a null place.
    """
    counted = locations.where("location IS NOT NULL").groupBy("location").agg(F.count(F.lit(1)).alias("posts"))
    places = names.where("name IS NOT NULL").select("name").distinct().select(folded("name").alias("place")).where("place <> ''").distinct()
    longest = places.agg(F.max(F.length("place"))).first()[0] or 0
    cut = counted.select("location", F.explode(place_candidates("location", F.lit(longest))).alias("cut"))
    found = cut.select("location", "cut.start", "cut.place").join(places, "place").groupBy("location").agg(
        F.max_by("place", F.struct(F.length("place"), -F.col("start"))).alias("place")
    )
    return counted.join(found, "location", "left").select("location", "place", "posts")
