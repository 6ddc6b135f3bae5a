"""Window functions and joins that preserve parallelism under data skew.

A single bot, year or heavily edited page can account for a third of a table. These hot keys are
detected by sampling and split into slices of roughly equal size. Sampling affects only
partitioning, never the result. Slice assignment is deterministic, so task retries are safe.
"""
