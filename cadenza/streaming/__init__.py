"""Structured Streaming jobs over the request log and enrolment feed."""
