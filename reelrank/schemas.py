"""Schemas of the tables and messages the jobs exchange."""

from pyspark.sql import types as T

# Ratings as exported (one CSV line per rating); the declared scan schema.
RATINGS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.IntegerType(), True),
        T.StructField("movieId", T.IntegerType(), True),
        T.StructField("rating", T.FloatType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

# Ratings as the application sends them, before any export.
LATER_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType(), True),
        T.StructField("movieId", T.LongType(), True),
        T.StructField("rating", T.FloatType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

# A record of the request topic, with the columns a Kafka source delivers.
REQUEST_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# The JSON body of a request: {"userId": n}.
REQUEST_BODY_SCHEMA = T.StructType([T.StructField("userId", T.IntegerType(), True)])

# One factor row of a model side.
FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("features", T.ArrayType(T.FloatType(), False), True),
    ]
)

# Flat recommendations: one row per user and rank.
FLAT_RECS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType(), False),
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("movieId", T.LongType(), False),
        T.StructField("rating", T.FloatType(), False),
    ]
)

KEYED_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
