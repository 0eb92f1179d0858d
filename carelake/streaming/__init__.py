"""Streaming jobs: stage provider files as they land, and keep the per-state
mart current, both restartable from their checkpoints."""
