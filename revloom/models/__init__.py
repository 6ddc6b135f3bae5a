"""Spark ML models trained on features computed in Spark from the revision history.

Each module has a function that trains and predicts, and another that evaluates the predictions
against held-out data.
"""
