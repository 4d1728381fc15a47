"""Predefined jobs that connect operators to inputs and outputs.

Most take ``(spark, data_dir)``, read the tables in that directory and return a DataFrame. Jobs that
write data take an ``output`` directory. If it is omitted, they write to scratch space, which exists
only for the lifetime of the application.
"""
