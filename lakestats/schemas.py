"""Column names and types of the tables and messages the package handles."""

from pyspark.sql import types as T

BIO_COLUMNS = ["athlete_id", "name", "sex", "born", "height", "weight",
               "country", "country_noc", "description", "special_notes"]

RESULT_COLUMNS = ["edition", "edition_id", "country_noc", "sport", "event",
                  "result_id", "athlete", "athlete_id", "pos", "medal",
                  "is_team_sport"]

# Biography as a relational table or a well-formed landing record holds it.
BIO_SCHEMA = T.StructType(
    [T.StructField("athlete_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in BIO_COLUMNS[1:]])

# The five fields the enrichment stream reads from a result message.
STREAM_EVENT_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.IntegerType()),
    T.StructField("sport", T.StringType()),
    T.StructField("medal", T.StringType()),
    T.StructField("country_noc", T.StringType()),
    T.StructField("event", T.StringType()),
])

# The fields the keyed stream tables (medal table, latest result, archive)
# read from a result message; ids are 64-bit.
RESULT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("edition_id", T.LongType()),
    T.StructField("result_id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("sport", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("medal", T.StringType()),
    T.StructField("country_noc", T.StringType()),
])

# A topic record as a message broker source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

STATS_KEYS = ["sport", "medal", "sex", "country_noc"]

# Statistics sink: key widths and the DECIMAL(5,2) averages of the table.
STATS_KEY_WIDTHS = {"sport": 100, "medal": 20, "sex": 1, "country_noc": 3}
STATS_SINK_SCHEMA = T.StructType([
    T.StructField("sport", T.StringType()),
    T.StructField("medal", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("country_noc", T.StringType()),
    T.StructField("avg_height", T.DecimalType(5, 2)),
    T.StructField("avg_weight", T.DecimalType(5, 2)),
    T.StructField("timestamp", T.TimestampType()),
])
