"""Spark session configuration for tests."""

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    # Use an unusual UTC offset to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.driver.memory": "6g",
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}
# Exercise large-data plans on small inputs: multiple partitions per shuffle and no automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
