"""Structured Streaming form of the monitoring job."""
