"""Spark session settings shared across tests."""

from spendlake.operators.sizes import TASK_BYTES, TASK_ROWS
from spendlake.sources.landing import SPLIT_BYTES

# Force large-table plans on small inputs: automatic broadcast joins are disabled, a key with
# 20 rows can count as skewed, and all but the smallest exports are read in multiple splits.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TASK_BYTES: "0",
    TASK_ROWS: "20",
    SPLIT_BYTES: "1000",
}
