"""SparkSession setup shared by the CLI and the tests."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Results do not depend on these settings. Cluster and spark-submit configuration takes precedence.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The duplicate monitor never evicts invoice state, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One load generates more classes than the default codegen cache holds, and isolated sessions cannot share
    # them, so every micro-batch would otherwise recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "billsieve", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override the cluster configuration, which overrides `DEFAULTS`."""
    overrides = [("spark.app.name", app_name), *(settings or {}).items()]
    # Settings from spark-submit and spark-defaults.conf are only readable once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
