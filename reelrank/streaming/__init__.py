"""Structured Streaming jobs: incremental silver ratings, live movie metrics, request serving."""
