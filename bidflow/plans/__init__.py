"""End-to-end jobs over a folder of feed tables.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that publish tables write them under a fresh folder of the session's shared
checkpoint root and return what they wrote, read back.
"""
