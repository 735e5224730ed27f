"""Build operational tables from user documents, without surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.functions.values import whole_number
from starcast.operators.reshape import split_to_rows
from starcast.sources.staging import StagedFeed


def profiles(user: StagedFeed) -> DataFrame:
    """Return one typed row per document. Note that the model stores `average_stars` as an integer."""
    return user.records(*model.USER.columns)


def elite_years(user: StagedFeed) -> DataFrame:
    """Explode each user's list of elite years into rows. Non-numeric elements become null."""
    exploded_df = split_to_rows(user.records("user_id", "elite"), "elite")
    return exploded_df.withColumn("elite", whole_number(F.col("elite")))


def listed_friends(user: StagedFeed) -> DataFrame:
    """Explode friend lists into rows, preserving raw values, including blanks and `None`.

    `starcast.social` cleans these into edges between known users.
    """
    return user.pieces("user_id", "friends").toDF("user_id_1", "user_id_2")
