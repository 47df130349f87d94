"""Detectors: k-nearest neighbours, Naive Bayes, random forest, isolation forest."""
