"""Batch jobs. Each takes a SparkSession and paths, and writes to a versioned directory.

`case_dir` contains raw CSV files. `register_dir`, `update_dir`, `request_dir`, `score_dir`,
`line_dir` and `site_dir` contain Parquet data with the schemas in `swabwise.schema.TABLE_SCHEMAS`.
"""
