"""Reading the catalogues' text ids as the integers the facts carry."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_id(text: Column, strip: bool = False) -> Column:
    """Text of ASCII digits only as bigint; anything else (spaces, signs, letters) is NULL.
    With ``strip`` outer white space is removed first."""
    if strip:
        text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
