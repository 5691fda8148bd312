"""Checkpointed Structured Streaming forms of staging, refresh and coverage."""
