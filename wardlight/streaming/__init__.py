"""Streaming jobs that incrementally update tables and models. All can be stopped and resumed."""
