"""Streaming scoring of flights in the air with a fitted delay job."""

from delaycast.streaming.scoring import departures_stream, score_stream, start_scoring

__all__ = ["departures_stream", "score_stream", "start_scoring"]
