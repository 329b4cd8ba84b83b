"""Jobs that assess survey quality and apply corrections."""
