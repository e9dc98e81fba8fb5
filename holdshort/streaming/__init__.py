"""Replay and aggregate the live flight feed, and keep the monitoring store up to date."""
