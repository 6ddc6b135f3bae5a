"""Structured Streaming jobs.

Revisions can arrive duplicated, out of order or years late, and none may be dropped. The jobs
therefore use no watermarks, and their output does not depend on batch boundaries or batch order.
"""
