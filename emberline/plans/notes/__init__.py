"""Text analysis of technician notes."""
