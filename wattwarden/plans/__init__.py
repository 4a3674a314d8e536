"""Batch analyses, organised by domain.

Each module has up to three layers: DataFrame-to-DataFrame transformations; ``run_*`` jobs that read
input paths and write an output; and named queries that run one of those against a data directory.
"""
