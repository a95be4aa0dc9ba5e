"""Places of requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import schemas as S

PLACE = ("vl_latitude", "vl_longitude")


def fill_missing_coordinates(silver: DataFrame) -> DataFrame:
    """Every request with its recorded coordinates, or else the most frequent ones recorded at its address.

    ``source`` is 'recorded', 'address' or 'none'. Pairs are counted per address before any row travels, so that
    a busy address is one row of the lookup; of equally frequent pairs the southernmost, then the westernmost
    is taken. Only requests without coordinates are looked up."""
    rows = silver.select(S.SILVER_KEY, *PLACE, "nm_incident_address", "cd_borough")
    recorded = F.col(PLACE[0]).isNotNull() & F.col(PLACE[1]).isNotNull()
    known = rows.where(recorded)
    address = F.col("nm_incident_address").alias("_address"), F.col("cd_borough").alias("_borough")
    pairs = known.where(F.col("nm_incident_address").isNotNull()).groupBy(*address, *PLACE).agg(F.count(F.lit(1)).alias("n"))
    usual = pairs.groupBy("_address", "_borough").agg(F.min(F.struct((-F.col("n")).alias("n"), *PLACE)).alias("_place"))
    found = rows.where(~recorded).join(usual, (F.col("nm_incident_address") == F.col("_address"))
                                       & F.col("cd_borough").eqNullSafe(F.col("_borough")), "left")
    return known.select(S.SILVER_KEY, *PLACE, F.lit("recorded").alias("source")).unionByName(found.select(
        S.SILVER_KEY, *[F.col("_place")[c].alias(c) for c in PLACE],
        F.when(F.col("_place").isNull(), "none").otherwise("address").alias("source")))


def cell(coordinate: str) -> Column:
    """The hundredth of a degree below a coordinate, exactly."""
    return (F.floor(F.col(coordinate) * 100) / 100).cast("decimal(10,2)")


def complaint_hotspots(silver: DataFrame) -> DataFrame:
    """How far each map cell and its neighbours stand out for a complaint type: the Getis-Ord Gi* score.

    The map is made of all cells of a hundredth of a degree with any request. Requests are counted by cell first; each
    count then goes to its own and the eight surrounding cells, so a busy place is one row and no cells are compared
    with one another. A score is positive where a type is more frequent around a cell than on the map as a whole."""
    located = silver.where(F.col(PLACE[0]).isNotNull() & F.col(PLACE[1]).isNotNull())
    counts = located.groupBy("nm_complaint_type", cell(PLACE[0]).alias("cell_lat"), cell(PLACE[1]).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n_here"))
    cells = counts.select("cell_lat", "cell_lon").distinct()
    steps = F.array(*[F.lit(x).cast("decimal(10,2)") for x in ("-0.01", "0.00", "0.01")])

    def around(rows: DataFrame) -> DataFrame:
        moved = rows.withColumn("_lat", F.explode(steps)).withColumn("_lon", F.explode(steps))
        return moved.withColumns({"_here": (F.col("_lat") == 0) & (F.col("_lon") == 0),
                                  "cell_lat": (F.col("cell_lat") + F.col("_lat")).cast("decimal(10,2)"),
                                  "cell_lon": (F.col("cell_lon") + F.col("_lon")).cast("decimal(10,2)")})

    # Every study cell with the number of study cells around it, itself included.
    study = around(cells).groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("m"), F.max("_here").alias("_study")).where("_study").drop("_study")
    size = cells.agg(F.count(F.lit(1)).cast("double").alias("n")).scalar()
    types = counts.groupBy(F.col("nm_complaint_type").alias("_type")).agg(
        F.sum("n_here").alias("_sum"), F.sum(F.col("n_here").cast("decimal(38,0)") * F.col("n_here")).alias("_squares")).withColumn("n", size)
    sums = around(counts).groupBy("nm_complaint_type", "cell_lat", "cell_lon").agg(
        F.sum(F.when(F.col("_here"), F.col("n_here")).otherwise(0)).alias("n_here"), F.sum("n_here").alias("n_around"))
    scored = sums.join(study, ["cell_lat", "cell_lon"]).join(types, F.col("nm_complaint_type").eqNullSafe(F.col("_type")))
    n, m, mean = F.col("n"), F.col("m"), F.col("_sum") / F.col("n")
    # The sums are whole numbers, so a type that is equally frequent everywhere has a spread of exactly zero.
    spread = F.sqrt(n * F.col("_squares").cast("double") - F.col("_sum").cast("double") * F.col("_sum")) / n
    divisor = F.when(n > 1, spread * F.sqrt(m * (n - m) / (n - 1)))
    return scored.select("nm_complaint_type", "cell_lat", "cell_lon", "n_here", "n_around",
                         F.when(divisor > 0, (F.col("n_around") - m * mean) / divisor).alias("z"))
