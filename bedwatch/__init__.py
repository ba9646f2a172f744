"""bedwatch: hospital capacity and quality analytics on Spark.

Loads raw bed-capacity and quality-rating feeds into a hospital dimension and
two fact tables, and reports on them; see ``bedwatch.jobs`` for the runnable
jobs.
"""
