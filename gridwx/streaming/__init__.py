"""Structured Streaming jobs that keep silver demand current from landed inputs."""
