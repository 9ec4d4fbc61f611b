"""Structured Streaming jobs: file arrivals drive the gate, loads and alerts."""
