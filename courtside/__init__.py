"""courtside: match analytics for two-sided contests (such as tennis) on Apache Spark.

The package turns raw match files into per-player match histories with rolling
form, career tables, a stored player table, pairwise matchup features, a tuned
boosted-tree winner model and batch or streaming predictions.  Every step is a
DataFrame -> DataFrame function so that Catalyst plans the whole job.

Layout:
    functions/  column expressions shared by the operators
    sources/    explicit-schema readers and writers
    operators/  the single steps of the pipelines
    plans/      composed jobs, each taking (spark, folder)
    streaming/  incremental jobs on Structured Streaming
"""

__version__ = "0.1.0"
