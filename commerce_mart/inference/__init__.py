"""Batch LLM inference on reviews."""
