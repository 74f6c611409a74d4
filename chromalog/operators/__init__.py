"""Operators: DataFrame-to-DataFrame steps on readings, batches and scores."""
