"""Structured Streaming jobs. Their results do not depend on arrival order, batch sizes or restarts.

Rows that arrive days late must still be included, so no job uses a watermark. Spark's state store holds only state
that scales with the number of days or stations. State that scales with the number of updates is stored in
date-partitioned tables, and each micro-batch reads only the affected partitions.
"""
