"""tarmac: airline commerce and operations analytics as Spark DataFrame jobs.

Sub-packages:
  sources    reading raw tables and publishing results (staged, atomic swaps)
  functions  column-level helpers (null-safe hashing, guarded ratios, identity keys,
             clock and path parsing) and frame-level helpers (latest-by, OR joins,
             exact ordered positions, name normalisation)
  operators  DataFrame -> DataFrame building blocks, one module per subject
  plans      the jobs: each takes (spark, folder) and returns the result DataFrame
  streaming  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
