"""Batch jobs, organized into one package per domain.

Each job is a function over DataFrames, paired with a ``(spark, data_dir)`` entry point that runs it
on a directory of input tables (see ``obsflow.sources.tables``).
"""
