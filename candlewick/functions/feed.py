"""Reading the numbers and labels of JSON feeds.

Feed values arrive as JSON strings or bare numbers; both are read as text
and converted here. Anything that is not a finite number gives null, which
callers turn into a reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,4)"
WIDE = "decimal(38,18)"


def price(text: Column) -> Column:
    """Text to a four-decimal price, rounded half-up; null unless a finite number."""
    return text.try_cast(PRICE)


def whole_volume(text: Column) -> Column:
    """Text to a whole share count ('12.0' is 12); null unless a whole finite number."""
    wide = text.try_cast(WIDE)
    return F.when(wide == F.floor(wide), wide.try_cast("bigint"))


#: JSON as the standard has it; Spark's parser would also take single quotes.
STRICT_JSON = {"allowSingleQuotes": "false"}


def only_json_value(text: Column) -> Column:
    """``text`` if it is one JSON value and nothing else, else null.

    Spark's parser stops after the first value. Put in brackets, text with more
    behind its value is either no array or one of several entries.
    """
    entries = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.when(F.size(entries) == 1, text)
