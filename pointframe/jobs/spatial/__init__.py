"""Jobs that clip, spatially partition and downsample the archive across file boundaries."""
