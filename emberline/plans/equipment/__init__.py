"""Jobs that analyze registered equipment: age, manufacturers and data quality of the device register."""
