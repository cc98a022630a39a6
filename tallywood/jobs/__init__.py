"""End-to-end jobs that read passenger CSV input and write to an output directory.

A CSV input is a file, a directory, a glob pattern, or a Parquet table of lines or files. Jobs are
idempotent: every output has a fixed name in the output directory and depends only on the input, so
a rerun overwrites all outputs, even after an interrupted run.
"""
