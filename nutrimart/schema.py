"""Names, types and fixed values of the food product data model."""

from pyspark.sql import types as T

# The ten clustering features in vector order, as the fact table names them.
FEATURES = [
    "completeness",
    "energy_kcal_100g",
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
]

# The same ten features as the delimited export spells them (hyphens kept), in vector order.
EXPORT_FEATURES = [
    "completeness",
    "energy-kcal_100g",
    "energy_100g",
    "fat_100g",
    "saturated-fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
]

# Field texts that a delimited export uses for a missing value (the empty field included);
# matched case-exact. These are the default missing-value markers of common dataframe readers.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Spellings of positive infinity accepted in numeric export fields.
INFINITY_TOKENS = ["inf", "Infinity", "INF"]

# An optional sign, digits with an optional point (or a leading point), and an optional exponent.
# Java regular expressions; \z anchors at the very end, so a trailing line break never matches.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# The fact table: ten nullable 32-bit floats in vector order, no key.
FACT_SCHEMA = T.StructType([T.StructField(c, T.FloatType(), True) for c in FEATURES])

# Columns that the export parser types, by their export (header) names, with their types.
FEED_STRING_COLUMNS = ["code", "product_name", "creator"]
FEED_INTEGER_COLUMNS = ["created_t", "last_updated_t", "last_image_t", "nova_group"]
FEED_DOUBLE_COLUMNS = EXPORT_FEATURES + ["fiber_100g"]

# Physical bounds of each feature per 100 g: (column, lower, upper), both ends allowed.
PLAUSIBLE_BOUNDS = [
    ("completeness", 0.0, 1.0),
    ("energy_kcal_100g", 0.0, 900.0),
    ("energy_100g", 0.0, 3800.0),
    ("fat_100g", 0.0, 100.0),
    ("saturated_fat_100g", 0.0, 100.0),
    ("carbohydrates_100g", 0.0, 100.0),
    ("sugars_100g", 0.0, 100.0),
    ("proteins_100g", 0.0, 100.0),
    ("salt_100g", 0.0, 100.0),
    ("sodium_100g", 0.0, 100.0),
]


def table_name(export_name: str) -> str:
    """The table spelling of an export column name: hyphens become underscores."""
    return export_name.replace("-", "_")
