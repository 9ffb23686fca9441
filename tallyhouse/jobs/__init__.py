"""Batch jobs: each reads its input, runs operators and writes its outputs under one folder."""
