"""chromalog: Spark jobs for repeated optical sensor measurements.

Clean capture logs, summarise batches with their uncertainty, derive spectral
features and training weights, calibrate distance, train and score colour and
distance models, and run the same work on live streams.
"""
