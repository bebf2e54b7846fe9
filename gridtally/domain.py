"""Domain constants: segments, measures, bands and default settings."""

from datetime import date

# Socio-demographic groups in order of wealth, and the codes that mean "not classified".
ACORN_GROUPS = ("Adversity", "Comfortable", "Affluent")
UNCLASSIFIED_GROUPS = ("ACORN-U", "ACORN-")

# Standard and time-of-use tariffs.
TARIFFS = ("Std", "ToU")

# Seasons of three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# Labels for consumption tiers 0, 1 and 2.
TIERS = ("Low", "Normal", "High")

# Temperature bands in Celsius: name, lower bound (exclusive), upper bound (inclusive).
TEMPERATURE_BANDS = (
    ("Very Cold", -20, 5),
    ("Cold", 5, 10),
    ("Cool", 10, 15),
    ("Mild", 15, 20),
    ("Warm", 20, 25),
    ("Hot", 25, 40),
)

# Daily aggregates of a meter's half-hourly readings.
ENERGY_MEASURES = (
    "energy_sum",
    "energy_min",
    "energy_max",
    "energy_mean",
    "energy_median",
    "energy_std",
)

# Numeric columns of a weather observation.
WEATHER_MEASURES = (
    "temperature_high",
    "temperature_low",
    "temperature_max",
    "temperature_min",
    "apparent_temperature_high",
    "apparent_temperature_low",
    "humidity",
    "wind_speed",
    "cloud_cover",
    "pressure",
    "visibility",
)

# Weather features used by the tier classifiers.
TIER_WEATHER_FEATURES = (
    "temperature_high",
    "temperature_low",
    "humidity",
    "wind_speed",
    "cloud_cover",
    "pressure",
)

# Demand column: total daily kWh divided by the number of households reporting that day.
DEMAND_COLUMN = "avg_kwh_per_household_per_day"

# Last day with complete meter data. The next day has only one half-hour interval.
CUTOFF_DAY = date(2014, 2, 27)

# Streaming jobs fit their thresholds and models on data before this date.
HISTORY_END = date(2013, 3, 1)

# The tier outlook is trained on data before this date.
FORECAST_START = date(2013, 9, 1)

SEED = 42
