"""Structured Streaming versions of the batch jobs; each resumes after a stop with exactly-once results."""
