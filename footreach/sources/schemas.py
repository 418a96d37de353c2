"""Fixed schemas of the columns each input table must carry.

Other columns a file carries pass through untouched.
"""

from pyspark.sql import types as T

TAGS = T.MapType(T.StringType(), T.StringType())
POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
MEMBER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)

_EDIT_FIELDS = [
    T.StructField("version", T.IntegerType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("ts", T.TimestampType()),
]

OSM_NODES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", TAGS),
        *_EDIT_FIELDS,
    ]
)

OSM_WAYS = T.StructType(
    [
        T.StructField("way_id", T.LongType()),
        T.StructField("node_ids", T.ArrayType(T.LongType())),
        T.StructField("tags", TAGS),
        *_EDIT_FIELDS,
    ]
)

OSM_RELATIONS = T.StructType(
    [
        T.StructField("relation_id", T.LongType()),
        T.StructField("members", T.ArrayType(MEMBER)),
        T.StructField("tags", TAGS),
        *_EDIT_FIELDS,
    ]
)

HOUSES = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

STOPS = T.StructType(
    [
        T.StructField("stop_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

AREAS = T.StructType(
    [
        T.StructField("area_id", T.StringType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    ]
)

ROUTER_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("stop_ids", T.ArrayType(T.LongType())),
        T.StructField("house_ids", T.ArrayType(T.LongType())),
        T.StructField("body", T.StringType()),
    ]
)

# Shape of a distance-table answer; unknown fields are ignored.
ROUTER_BODY = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("distances", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("sources", T.ArrayType(T.StructType([T.StructField("distance", T.DoubleType())]))),
        T.StructField(
            "destinations", T.ArrayType(T.StructType([T.StructField("distance", T.DoubleType())]))
        ),
    ]
)

EXTRACT_BLOCKS = T.StructType([T.StructField("block_id", T.LongType()), T.StructField("data", T.BinaryType())])

REGISTER_FILES = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("data", T.BinaryType())])
