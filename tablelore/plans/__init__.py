"""Prebuilt jobs: each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take ``out_dir``. Rerunning a job with the same ``out_dir`` resumes or
refreshes its output. If omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
