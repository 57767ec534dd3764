"""The train/holdout split of movies for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return true for every fifth ``movie_id``. The split is fixed, so runs are comparable."""
    return F.col("movie_id") % _HOLDOUT_MODULUS == 0
