"""Distinguish SQL statement errors from transient cluster or storage failures."""

from __future__ import annotations

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException

# Exceptions raised by statement execution. Neither covers a lost connection to the JVM.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# SQLSTATE classes that indicate a statement or data error, regardless of the underlying cause.
_STATEMENT_SQLSTATE_CLASSES = ("0A", "21", "22", "23", "42", "P0")

_TRANSIENT_EXCEPTIONS = (
    "java.io.IOException",
    "java.lang.InterruptedException",
    "java.lang.OutOfMemoryError",
)


def classify_statement_error(error: PySparkException | Py4JJavaError) -> str | None:
    """Return the error condition or exception class name, or None if a retry might succeed."""
    causes = _get_cause_chain(error)
    for cause in causes:
        has_condition = (
            _is_instance_of_any(cause, "org.apache.spark.SparkThrowable")
            and cause.getCondition()
        )
        is_read_error = has_condition and cause.getCondition().startswith(
            "FAILED_READ_FILE"
        )
        if is_read_error or _is_instance_of_any(cause, *_TRANSIENT_EXCEPTIONS):
            return None
        if has_condition and (cause.getSqlState() or "").startswith(
            _STATEMENT_SQLSTATE_CLASSES
        ):
            return cause.getCondition()
    if not causes or _is_scheduler_error(causes[-1]):
        return None
    return causes[-1].getClass().getSimpleName()


def _is_scheduler_error(root_cause: JavaObject) -> bool:
    """Detect executor loss or job cancellation, which Spark reports without a nested cause."""
    is_generic = root_cause.getClass().getName() == "org.apache.spark.SparkException"
    return is_generic and root_cause.getCondition() in (None, "SPARK_JOB_CANCELLED")


def _get_cause_chain(error: Exception) -> list[JavaObject]:
    causes = [getattr(error, "java_exception", None) or getattr(error, "_origin", None)]
    while causes[-1] is not None:
        causes.append(causes[-1].getCause())
    return causes[:-1]


def _is_instance_of_any(cause: JavaObject, *class_names: str) -> bool:
    return any(
        is_instance_of(SparkContext._gateway, cause, name) for name in class_names
    )
