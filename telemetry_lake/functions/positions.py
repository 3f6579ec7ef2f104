"""Position text to coordinates.

Producers send a position as a JSON array ``[latitude, longitude]`` and the landed
tables keep it as text. A position is valid only when the text is a JSON array of
exactly two numbers; anything else (NULL, empty text, one number, a string element)
gives NULL latitude and longitude and never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON number, and an array of exactly two of them with nothing around it. The text is
# checked by this pattern and parsed once.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_PAIR = r"^[ \t\r\n]*\[[ \t\r\n]*NUMBER[ \t\r\n]*,[ \t\r\n]*NUMBER[ \t\r\n]*\][ \t\r\n]*\z".replace("NUMBER", _NUMBER)


def parse_position(location: Column | str) -> Column:
    """Struct ``(latitude, longitude)`` of doubles; both NULL unless the text is valid."""
    text = F.col(location) if isinstance(location, str) else location
    arr = F.from_json(F.when(text.rlike(_PAIR), text), "array<double>")
    return F.struct(F.try_element_at(arr, F.lit(1)).alias("latitude"), F.try_element_at(arr, F.lit(2)).alias("longitude"))


def with_position(df: DataFrame, location: str = "location", prefix: str = "") -> DataFrame:
    """Add ``latitude`` and ``longitude`` columns parsed from ``location``.

    The text is parsed once per row: the struct is materialised in one projection and
    its two fields are read in the next.
    """
    tmp = f"__{prefix}pos"
    return (df.withColumn(tmp, parse_position(location))
              .withColumn(f"{prefix}latitude", F.col(f"{tmp}.latitude"))
              .withColumn(f"{prefix}longitude", F.col(f"{tmp}.longitude"))
              .drop(tmp))
