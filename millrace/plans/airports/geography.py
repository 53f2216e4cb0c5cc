"""Filter and pair airports by location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import join_fields
from millrace.operators.pairs import inequality_join


def filter_by_states(airports: DataFrame, states: Sequence[str]) -> DataFrame:
    """Return the airports in any of the given states, using a single scan."""
    return airports.where(F.col("state_code").isin(*states))


def filter_north_of(airports: DataFrame, latitude: float) -> DataFrame:
    """Return the name and latitude of each airport strictly north of ``latitude``."""
    return airports.where((F.col("latitude") > latitude) & ~F.isnan("latitude")).select(
        "airport_name", "latitude"
    )


def format_country_airports(airports: DataFrame, country: str) -> DataFrame:
    """Format each airport in ``country`` as 'name, city, country' in a ``line`` column."""
    line = join_fields(["airport_name", "city", "country"], ", ")
    return airports.where(F.col("country") == country).select(line.alias("line"))


def north_south_pairs(airports: DataFrame) -> DataFrame:
    """Pair each airport with every other airport south of it. Output size is quadratic, so filter first."""
    latitudes = airports.select("iata", "latitude")
    north = latitudes.toDF("north_iata", "north_latitude")
    south = latitudes.toDF("south_iata", "south_latitude")
    pairs = inequality_join(north, south, "north_latitude", "south_latitude")
    return pairs.where(F.col("south_iata") != F.col("north_iata"))
