"""Structured Streaming jobs that incrementally update profiles, drafts and the store."""
