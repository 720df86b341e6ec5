"""End-to-end batch jobs that read a source, transform it and publish to a ``Store``.

Every job can be safely interrupted and rerun. ``output`` specifies the store; if omitted, the job
writes to a new directory under ``spark.checkpoint.dir``.
"""
