"""Readers for the warehouse's inputs: raw entity tables, landed files, logs."""
