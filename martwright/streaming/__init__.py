"""Streaming table updates that produce the same results across restarts and replays."""
