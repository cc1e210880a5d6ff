"""The census person-record layout: column names in file order and their types.

Extract files carry no header, so names are assigned by position.
"""

from pyspark.sql import types as T

# Column names of a census extract record, in file order.
CENSUS_COLUMNS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "native_country", "income",
]

# 1-based positions of the numeric fields; age (position 1) is an integer,
# the others are decimal numbers.
INTEGER_FIELDS = [1]
DECIMAL_FIELDS = [3, 5, 11, 12, 13]

TARGET = "income"
HIGH_INCOME = ">40K"

CENSUS_SCHEMA = T.StructType([
    T.StructField(name,
                  T.IntegerType() if pos in INTEGER_FIELDS
                  else T.DoubleType() if pos in DECIMAL_FIELDS
                  else T.StringType())
    for pos, name in enumerate(CENSUS_COLUMNS, start=1)
])
