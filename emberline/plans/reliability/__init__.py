"""Reliability analysis of device failures by frequency, location and failure mode."""
