"""Jobs that detect and measure above-ground objects: trees, forest plots and buildings."""
