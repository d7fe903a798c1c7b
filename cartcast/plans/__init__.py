"""Batch jobs. Each validates its inputs, runs operators or models, and writes to an output directory."""
