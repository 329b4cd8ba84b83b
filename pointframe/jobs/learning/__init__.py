"""Jobs that train MLlib models on the archive and generate predictions."""
