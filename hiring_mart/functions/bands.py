"""Applicant age bands.

The bands include their upper bound, and ages 56-60 carry the label
'50 to 60'. Negative ages and ages over 60 fall in '60+'; a null age has no
band.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (highest age in the band, label), in ascending order of age.
AGE_BANDS = [
    (15, "0 to 15"),
    (20, "15 to 20"),
    (25, "20 to 25"),
    (30, "25 to 30"),
    (35, "30 to 35"),
    (40, "35 to 40"),
    (45, "40 to 45"),
    (50, "45 to 50"),
    (55, "50 to 55"),
    (60, "50 to 60"),
]
OVER_LABEL = "60+"

BAND_LABELS = [label for _, label in AGE_BANDS] + [OVER_LABEL]


def age_band(age) -> Column:
    """Band label of an integer age column (null for a null age)."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull(), F.lit(None).cast("string")).when(a < 0, OVER_LABEL)
    for upper, label in AGE_BANDS:
        expr = expr.when(a <= upper, label)
    return expr.otherwise(OVER_LABEL)
