"""Tables maintained incrementally with Structured Streaming.

No job uses a watermark, because late-arriving changes must always be applied. Each micro-batch
writes only changed data and publishes all its tables in one atomic commit.
"""
