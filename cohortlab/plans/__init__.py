"""Batch jobs that chain operators and write the results.

Each job reads the warehouse in ``data_dir`` and writes under ``out_dir``, by default a new subdirectory of the
session's shared directory. Each is safe to rerun after an interruption and returns a view of its output.
"""
