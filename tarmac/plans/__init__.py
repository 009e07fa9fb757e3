"""Jobs: each function takes (spark, folder) and returns the result DataFrame.

A job reads the source tables it needs from ``folder`` (``<folder>/<table>.parquet``) and
chains operators.  Where plain SQL can state the same result, the module keeps it next to
the job as ``<JOB>_SQL`` (DuckDB dialect over views named like the tables); the test suite
compares the two.
"""


def round_half_up_sql(expr: str, digits: int) -> str:
    """SQL text rounding ``expr`` the way Spark's ``round`` does: half-up on the shortest
    decimal form of the double (so 201 / 200 = 1.005 gives 1.01), not on its binary value.
    The decimal keeps 24 places so that form is not rounded before the rounding proper
    (9.36 / 48 = 0.19499999999999998 gives 0.19); meant for ratios below 10^14."""
    return f"round(CAST(CAST(({expr})::DOUBLE AS VARCHAR) AS DECIMAL(38, 24)), {digits})::DOUBLE"
