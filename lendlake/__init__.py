"""lendlake: lending-portfolio analytics on Spark.

Per-applicant history summaries, the applicant analytics mart and wide feature
table, default-rate reports, profiling and quality checks, scorecard and model
scoring with risk bands, exact evaluation metrics, feature attributions,
analyst-question logs and an incremental instalment refresh, all as
DataFrame / Spark SQL / MLlib / Structured Streaming jobs.
"""
