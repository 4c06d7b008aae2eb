"""Session settings the jobs rely on.

The validation plans check 30 or more columns in one projection and then
filter on the result.  Catalyst's constraint propagation infers every
implied predicate over those aliases, which grows combinatorially and can
spend minutes in the optimizer for a plan that runs in a second; the jobs
switch it off (it only feeds extra ``isnotnull`` filters, which these plans
do not need).  Adaptive execution is switched on so shuffle partition
counts and skewed joins are re-planned from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` to the session the jobs run in."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark
