"""Preparing text corpora for language models.

Each module holds one operator.  Its general function takes DataFrames; the
function at its end takes ``(spark, folder)`` and returns one summary row per
document or page of the tables in that folder.
"""
