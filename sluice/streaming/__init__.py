"""Structured Streaming jobs: the same typing, merging and counting as the batch layers, run
incrementally over arriving raw or bronze rows with durable progress in checkpoints."""
