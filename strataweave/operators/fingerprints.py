"""Content hashes that identify rows without a key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's defaults would drop nulls and microseconds, and depend on the session time zone.
_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add `row_json`, the whole row as a JSON object, and `fingerprint`, its 64-bit hash.

    Hashing the columns directly would skip nulls, so ('a', null) and (null, 'a') would collide.
    """
    json_df = df.withColumn("row_json", F.to_json(F.struct("*"), _ROW_JSON_OPTIONS))
    return json_df.withColumn("fingerprint", F.xxhash64("row_json"))
