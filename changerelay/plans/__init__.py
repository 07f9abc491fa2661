"""End-to-end jobs over a folder of replication tables.

Every public job takes ``(spark, folder)`` plus keyword parameters and returns
a DataFrame; jobs with side outputs also offer a ``*_tick`` function returning
all outputs and a ``write_*`` function that stores them.
"""
