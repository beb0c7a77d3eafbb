"""Thresholds for classifying days (frost, hot, wet and so on), in degrees Celsius and millimetres."""

FROST_C = 0.0
COLD_DAY_C = -12.0
TROPICAL_NIGHT_C = 25.0
HOT_DAY_C = 33.0
DEGREE_DAY_BASE_C = 18.0

WET_DAY_MM = 1.0
HEAVY_RAIN_MM = 80.0

# Minimum number of consecutive days for each kind of spell.
MIN_SPELL_DAYS = {"heat": 2, "cold": 2, "dry": 10}
