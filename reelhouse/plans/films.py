"""Film analysis: which films are rented together, which are central, and which ratings each country rents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import calendar_date, normalized_rating
from reelhouse.operators.graph import weighted_pagerank
from reelhouse.plans.current import RENTAL_CURRENT_SQL, build_rental_current
from reelhouse.plans.reports import rentals_with_copy
from reelhouse.sources.tables import parquet_sources

BASKET = ("customer_id", "store_id", "day")


def basket_films(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """(customer, store, day, film): the films of each shop-visit basket, once for each rented copy."""
    # Rentals meet their copies with the day alone, as the time isn't needed.
    renting = rc.select("customer_id", "inventory_id", calendar_date("rental_date").alias("day")).dropna()
    return rentals_with_copy(renting, inventory).select(*BASKET, "film_id").dropna()


def co_rental_pairs(rc: DataFrame, inventory: DataFrame, min_baskets: int = 2) -> DataFrame:
    """(film_a, film_b, baskets) for film_a < film_b sharing at least ``min_baskets`` baskets.

    Each basket is sorted by film, and each of its films is paired with those
    before it, so baskets are shuffled and sorted once and never joined to
    themselves. Pair counts are aggregated with a map-side partial step.
    """
    by_film = Window.partitionBy(*BASKET).orderBy("film_id")
    smaller = F.collect_set("film_id").over(by_film.rangeBetween(Window.unboundedPreceding, -1))
    before = F.lag("film_id").over(by_film)
    items = basket_films(rc, inventory).select("film_id", smaller.alias("smaller"), before.alias("before"))
    # A film rented twice in a basket counts once.
    once = items.where(F.col("before") < F.col("film_id"))
    pairs = once.select(F.explode("smaller").alias("film_a"), F.col("film_id").alias("film_b"))
    counted = pairs.groupBy("film_a", "film_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counted.where(F.col("baskets") >= min_baskets)


def film_co_rental_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of films rented in the same visit basket at least twice."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "customer_id", "inventory_id"])
    return co_rental_pairs(rc, src["inventory"])


FILM_CO_RENTAL_PAIRS_SQL = f"""
WITH rc AS ({RENTAL_CURRENT_SQL}),
  b AS (SELECT DISTINCT rc.customer_id, i.store_id, CAST(rc.rental_date AS DATE) AS d, i.film_id
        FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id WHERE rc.customer_id IS NOT NULL)
SELECT x.film_id AS film_a, y.film_id AS film_b, count(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.store_id = y.store_id AND x.d = y.d
                 AND x.film_id < y.film_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def build_film_co_rental_pagerank(rc: DataFrame, inventory: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Weighted PageRank over the graph of films co-rented in at least one basket."""
    edges = co_rental_pairs(rc, inventory, min_baskets=1).select(
        F.col("film_a").alias("a"), F.col("film_b").alias("b"), F.col("baskets").cast("double").alias("w")
    )
    scores = weighted_pagerank(edges, tolerance=tolerance)
    return scores.select(F.col("node").alias("film_id"), "score")


def film_co_rental_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films ranked by weighted PageRank in the co-rental graph."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "customer_id", "inventory_id"])
    return build_film_co_rental_pagerank(rc, src["inventory"])


def build_film_rating_mix_by_country(
    rc: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    store: DataFrame,
    address: DataFrame,
    city: DataFrame,
    country: DataFrame,
) -> DataFrame:
    """Rentals per country, year and normalised rating, with their share of the country's year.

    Rentals are counted per store, film and year first; ratings and locations
    are joined to those counts. Countries are told apart by id.
    """
    counts = rentals_with_copy(rc, inventory).groupBy(
        "store_id", "film_id", F.year("rental_date").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("n"))
    located = (
        store.select("store_id", "address_id").dropDuplicates(["store_id"])
        .join(address.select("address_id", "city_id"), "address_id")
        .join(city.select("city_id", "country_id"), "city_id")
        .join(country.select("country_id", "country"), "country_id")
    )
    rated = film.select("film_id", normalized_rating("rating").alias("rating"))
    mix = (
        counts.join(rated, "film_id").join(located, "store_id")
        .groupBy("country_id", "country", "year", "rating").agg(F.sum("n").alias("rentals"))
    )
    whole = F.sum("rentals").over(Window.partitionBy("country_id", "year"))
    return mix.withColumn("share", F.col("rentals") / whole)


def film_rating_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rentals that each film rating takes per country and year."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    tables = ("inventory", "film", "store", "address", "city", "country")
    return build_film_rating_mix_by_country(rc, *(src[t] for t in tables))


FILM_RATING_MIX_BY_COUNTRY_SQL = f"""
WITH rc AS ({RENTAL_CURRENT_SQL}),
  s AS (SELECT DISTINCT store_id, address_id FROM store),
  mix AS (
  SELECT n.country_id, n.country, CAST(year(rc.rental_date) AS INT) AS year,
         coalesce(upper(trim(f.rating)), 'UNRATED') AS rating, count(*) AS rentals
  FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  JOIN s ON i.store_id = s.store_id JOIN address a ON s.address_id = a.address_id
  JOIN city c ON a.city_id = c.city_id JOIN country n ON c.country_id = n.country_id
  GROUP BY 1, 2, 3, 4)
SELECT *, rentals / sum(rentals) OVER (PARTITION BY country_id, year) AS share FROM mix
"""
