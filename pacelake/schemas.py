"""Column names and Spark schemas shared by the jobs."""

from pyspark.sql import types as T

ID = "Id"
ACTIVITY_DATE = "ActivityDate"
DATE = "dateFor"

# The three metrics whose day-to-day changes are tracked, in output order.
DELTA_METRICS = ["TotalSteps", "TotalDistance", "Calories"]

# The four activity-level minute columns, in output order.
MINUTE_COLUMNS = [
    "VeryActiveMinutes",
    "FairlyActiveMinutes",
    "LightlyActiveMinutes",
    "SedentaryMinutes",
]

# Percentage column for each minute column.
SHARE_COLUMNS = [
    "VeryActivePercentage",
    "FairlyActivePercentage",
    "LightlyActivePercentage",
    "SedentaryPercentage",
]

# A daily record as trackers and exports deliver it.
RECORD_FIELDS = [
    ("Id", T.LongType()),
    ("ActivityDate", T.StringType()),
    ("TotalSteps", T.LongType()),
    ("TotalDistance", T.DoubleType()),
    ("TrackerDistance", T.DoubleType()),
    ("LoggedActivitiesDistance", T.DoubleType()),
    ("VeryActiveMinutes", T.LongType()),
    ("FairlyActiveMinutes", T.LongType()),
    ("LightlyActiveMinutes", T.LongType()),
    ("SedentaryMinutes", T.LongType()),
    ("Calories", T.LongType()),
]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# The flat daily-records table also carries its arrival time.
ACTIVITY_DAYS_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("received_at", T.TimestampType(), True)]
)

# Daily changes as the transform computes them.
DELTAS_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType(), True),
        T.StructField("dateFor", T.DateType(), True),
        T.StructField("TotalSteps", T.LongType(), True),
        T.StructField("TotalDistance", T.DoubleType(), True),
        T.StructField("Calories", T.LongType(), True),
        T.StructField("TotalStepsDiff", T.LongType(), True),
        T.StructField("TotalDistanceDiff", T.DoubleType(), True),
        T.StructField("CaloriesDiff", T.LongType(), True),
    ]
)

# The warehouse target, in its declared column order.  No key is declared: a person has many days.
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("dateFor", T.DateType(), True),
        T.StructField("TotalSteps", T.IntegerType(), True),
        T.StructField("TotalDistance", T.DoubleType(), True),
        T.StructField("Calories", T.IntegerType(), True),
        T.StructField("TotalStepsDiff", T.IntegerType(), True),
        T.StructField("TotalDistanceDiff", T.DoubleType(), True),
        T.StructField("CaloriesDiff", T.IntegerType(), True),
    ]
)
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]

# Default first-load watermark: the day before the first day that is loaded.
DEFAULT_START_DATE = "2016-03-24"
