"""Jobs that transform points between coordinate systems."""
