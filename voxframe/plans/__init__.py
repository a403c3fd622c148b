"""Whole jobs over a folder of corpus tables.

Every job takes ``(spark, data_dir, ...)`` with keyword parameters that have
defaults, reads the Parquet tables it needs from ``data_dir`` and returns a
DataFrame. Jobs that also publish files or tables write under the session's
work folder (see :mod:`voxframe.session`) unless given a folder.
"""
