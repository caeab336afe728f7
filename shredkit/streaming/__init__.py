"""Structured Streaming drivers: micro-batch fan-out, metrics, resume and stateful views."""
