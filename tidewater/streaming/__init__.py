"""Structured Streaming entry points: file arrivals drive the batch jobs."""

from tidewater.streaming.ratings import stream_ratings_to_bronze

__all__ = [ "stream_ratings_to_bronze"]
