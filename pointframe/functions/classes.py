"""SQL predicates for the standard ASPRS point classes."""

GROUND = "classification = 2"
VEGETATION = "classification BETWEEN 3 AND 5"
HIGH_VEGETATION = "classification = 5"
BUILDING = "classification = 6"
WATER = "classification = 9"
BRIDGE = "classification = 17"
NOISE_CLASSES = (7, 18)
NOISE = f"classification IN {NOISE_CLASSES}"
NOT_NOISE = f"NOT ({NOISE})"
