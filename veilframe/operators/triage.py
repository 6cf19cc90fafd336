"""Group error logs for triage without exposing personal data."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, sha2

from veilframe.functions.text import redact_text

# Every case variant of "error". Unlike a regex, an IN filter can be pushed down to the scan.
_ERROR_CASE_VARIANTS = ["".join(letters) for letters in product(*zip("ERROR", "error"))]


def group_errors(logs: DataFrame) -> DataFrame:
    """Group distinct error lines by redacted message, with line, customer and service counts and first/last seen times.

    ``logs`` has ``log_id, logged_at, service, severity, customer_id, message``.
    """
    errors = logs.filter(
        col("severity").isin(_ERROR_CASE_VARIANTS) & col("message").isNotNull()
    )
    redacted = errors.withColumn("message", redact_text(col("message"))).withColumn(
        "digest", sha2("message", 256)
    )
    # Shuffle log lines with only a message digest. The message goes in a separate row, shuffled just once per task.
    exploded = redacted.selectExpr(
        "digest",
        """inline(array(
            struct(struct(log_id, logged_at, service, customer_id) AS line, NULL AS message),
            struct(NULL AS line, message)
        ))""",
    )
    grouped = exploded.distinct().groupBy("digest")
    return grouped.agg(
        F.max("message").alias("message"),
        count("line").alias("log_lines"),
        count_distinct("line.customer_id").alias("customers"),
        count_distinct("line.service").alias("services"),
        F.min("line.logged_at").alias("first_seen"),
        F.max("line.logged_at").alias("last_seen"),
    ).drop("digest")
