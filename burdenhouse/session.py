"""Spark session setup tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than Spark's codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("burdenhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def return_freed_memory(spark: SparkSession) -> None:
    """Trim the driver JVM's native heap to release freed memory to the operating system.

    Planning many different queries causes heavy JIT compilation, after which glibc retains hundreds
    of megabytes of freed memory. This is a no-op on JVMs without `System.trim_native_heap`.
    """
    gateway = spark.sparkContext._gateway
    java = gateway.jvm.java
    management = gateway.jvm.javax.management
    arguments = gateway.new_array(java.lang.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is closed to reflection, so use its interface.
    methods = java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
