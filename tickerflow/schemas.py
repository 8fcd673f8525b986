"""Schemas of the two inputs and of the raw line feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Daily bar columns in file order: the low comes before the high, and the
# volume is widened to 64 bits so values of 2^31 and more survive.
PRICE_COLUMNS = ("ticker", "open", "close", "adj_close", "low", "high", "volume", "date")
PRICE_NUMBER_COLUMNS = ("open", "close", "adj_close", "low", "high")

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

COMPANY_COLUMNS = ("ticker", "exchange", "name", "sector", "industry")

COMPANY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COMPANY_COLUMNS])

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Text that marks an unknown sector or industry in the listing files.
MISSING_TEXT = "N/A"
