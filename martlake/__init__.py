"""martlake: marketplace order analytics as composable Spark DataFrame operators.

The package stages raw order tables, builds a star-schema warehouse with
incremental loads, computes iceberg cubes for sales and logistics, profiles
and repairs dirty data, derives per-person customer features, tests
statistical associations and segments customers by clustering.

Layout:
    sources    reading and writing tables, snapshots, folders
    functions  column expressions (trimming, day arithmetic, late flags, p-values)
    operators  generic DataFrame operators (staging, dense keys, modes, iceberg, ...)
    plans      marketplace recipes built from the operators (star, cubes, features, ...)
    streaming  Structured Streaming versions of the fact load and monthly counts
    jobs       one function per named job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
