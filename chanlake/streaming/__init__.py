"""Structured Streaming jobs that keep raw messages and reports current."""
