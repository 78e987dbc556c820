"""Structured Streaming jobs: stateful chase features, transitions, windowed targets."""
