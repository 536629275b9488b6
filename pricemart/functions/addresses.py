"""Extract fields from a trimmed address in the format ``street, suburb STATE postcode``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricemart.functions import ColumnOrName

_POSTCODE_PATTERN = r"(?:^| )([0-9]++)\z"
_SUBURB_PATTERN = r",([^,]*) [^ ,]++ ++[0-9]++\z"


def postcode(address: ColumnOrName) -> Column:
    """Return the last token if it is all digits, preserving leading zeros; otherwise null."""
    return F.nullif(F.regexp_extract(address, _POSTCODE_PATTERN, 1), F.lit(""))


def suburb(address: ColumnOrName) -> Column:
    """Return the lowercased text between the last comma and the state, or null if a field is missing."""
    name = F.regexp_extract(address, _SUBURB_PATTERN, 1)
    return F.nullif(F.lower(F.trim(name)), F.lit(""))
