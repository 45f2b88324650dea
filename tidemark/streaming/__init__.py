"""Structured Streaming jobs: the same transforms as the batch jobs, over feeds read as streams.

Every job takes a checkpoint folder and resumes from it after a stop.  Sinks
either use the exactly-once file sink or write one folder per micro-batch id,
once, so a retried batch neither repeats nor removes output.
"""
