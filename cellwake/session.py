"""Recommended Spark session settings. They only affect performance: results are the same under any settings."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let writes partitioned by table or verdict keep one file open per partition instead of sorting rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Stores mix large and small files. With the default open cost, the large files get packed into a few tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Use a shuffled hash join when the build side's partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def start_session(builder: SparkSession.Builder) -> SparkSession:
    """Start a session, applying each recommended setting unless the builder or cluster already sets it."""
    # Capturing the Python call site of every column expression slows down plan construction.
    spark = builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
