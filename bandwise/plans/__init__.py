"""Football match reports built from the generic operators.

Every report has a pure form taking DataFrames and a ``*_job`` form taking
``(spark, data_dir)`` that reads the tables of that folder and runs it.
"""
