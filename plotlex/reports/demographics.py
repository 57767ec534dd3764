"""Cast demographics by movie country and release decade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotlex.functions import fields
from plotlex.functions.dates import decade_of
from plotlex.sources.dump import ACTOR_FIELDS, parse_movies, parse_tsv

# Zero-based indexes of the gender and age fields in a character line.
_GENDER, _AGE = 5, 9


def cast_demographics(movie_lines: DataFrame, character_lines: DataFrame) -> DataFrame:
    """Compute ``(country, decade, gender, n_roles, role_share, median_age)`` from the raw lines.

    A role is a distinct character line of a movie with a release year, and is counted once for each
    of the movie's countries. ``role_share`` is computed within each country and decade. Only ages
    of one to three digits are considered valid. Roles are pre-aggregated by age before the join,
    so a serial's large cast does not create a hot key.
    """
    movie_countries = (
        parse_movies(movie_lines)
        .rows()
        .withColumn("country", F.explode_outer("countries"))
    )
    movies = movie_countries.groupBy("id").agg(
        decade_of(F.min("release_year")).alias("decade"),
        F.collect_set("country").alias("countries"),
    )
    gender, age = (
        F.get(fields.split_tab_fields("line"), position) for position in (_GENDER, _AGE)
    )
    roles = parse_tsv(
        character_lines.select("line").distinct(),
        ACTOR_FIELDS,
        gender=fields.null_if_empty(gender),
        age=F.when(fields.matches_pattern(age, "[0-9]{1,3}"), age).cast("int"),
    )
    role_counts = roles.rows().groupBy("id", "gender", "age").count()
    joined = role_counts.join(movies.filter(F.col("decade").isNotNull()), "id")
    demographics = (
        joined.withColumn("country", F.explode("countries"))
        .groupBy("country", "decade", "gender")
        .agg(
            F.sum("count").alias("n_roles"),
            F.percentile("age", 0.5, F.col("count")).alias("age"),
        )
    )
    role_share = F.col("n_roles") / F.sum("n_roles").over(
        Window.partitionBy("country", "decade")
    )
    return demographics.withColumns(
        {"role_share": role_share, "median_age": F.col("age")}
    ).drop("age")
