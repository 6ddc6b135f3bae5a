"""Graph algorithms for contributor collaboration and revision lineage.

Iterative algorithms checkpoint each iteration to scratch storage and delete the previous one. This
keeps query plans short and limits recomputation after an executor failure to one iteration.
"""
