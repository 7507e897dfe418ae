"""Subscriber analytics on Spark.

Loads delimited usage, ping and base-station feeds, extracts a cohort's web
traffic per load partition, and turns each subscriber's base-station pings into
mobility tags: typical leave and return times and a place-category signature
for workdays and rest days.  Every job is a chain of Spark DataFrame
operations; the modules are:

``functions``  column expressions (time parsing, rounding, distances)
``sources``    table and feed readers, partition manifests, table writers
``operators``  DataFrame-to-DataFrame building blocks
``plans``      whole jobs that read a folder of tables and return results
``streaming``  Structured Streaming versions of the incremental jobs
"""

SUBSCRIBER = "prod_inst_num_first_enc"
