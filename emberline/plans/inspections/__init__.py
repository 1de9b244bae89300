"""Jobs that analyze inspection coverage, findings and gaps."""
