"""Readers and writers: stored tables, stages, the feature store, ground truth, captures."""
