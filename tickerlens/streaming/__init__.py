"""Structured Streaming jobs over arriving quotes and quote files.

Every job keeps its progress in a checkpoint folder and writes through a
sink that is idempotent per micro-batch, so a restart neither loses nor
double-counts rows, and the final result does not depend on batch sizes.
"""
