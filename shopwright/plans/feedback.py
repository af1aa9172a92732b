"""What customers state: addresses that contradict their zip, and words of their complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.plans.dimensions import build_geolocation_dim
from shopwright.sources.raw import read_raw


def comparable_place(col: str) -> Column:
    """A city's name without what follows a slash or surrounds it; it equals others whatever case and accents."""
    name = F.regexp_replace(F.substring_index(F.col(col), "/", 1), r"^\s+|\s+$", "")
    return F.collate(name, "UNICODE_CI_AI")


def conflicting_places(people: DataFrame, places: DataFrame, states: DataFrame) -> DataFrame:
    """Rows of ``people`` (source, id, zip_code, stated_city, stated_state) that contradict their zip's place.

    People whose zip has no place are left out. A state code that isn't listed contradicts any place.
    """
    zips = places.select("zip_code", F.col("city").alias("zip_city"), F.col("state_name").alias("zip_state_name"))
    names = states.select(F.col("sigla").alias("stated_state"), F.col("nome").alias("_stated")).dropDuplicates(["stated_state"])
    found = people.join(zips, "zip_code").join(names, "stated_state", "left")
    city = F.coalesce(comparable_place("stated_city") != comparable_place("zip_city"), F.lit(False))
    state = ~F.col("_stated").eqNullSafe(F.col("zip_state_name")) | F.col("_stated").isNull()
    return found.select("source", "id", "zip_code", "stated_city", "stated_state", "zip_city", "zip_state_name",
                        city.alias("city_differs"), state.alias("state_differs")).where("city_differs or state_differs")


def address_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers and customers whose stated city or state is not that of their zip in the warehouse."""
    people = None
    for kind in ("seller", "customer"):
        rows = read_raw(spark, folder, f"shop_{kind}s").select(
            F.lit(kind).alias("source"), F.col(f"{kind}_id").alias("id"), F.col(f"{kind}_zip_code_prefix").alias("zip_code"),
            F.col(f"{kind}_city").alias("stated_city"), F.col(f"{kind}_state").alias("stated_state"))
        people = rows if people is None else people.unionByName(rows)
    return conflicting_places(people, build_geolocation_dim(spark, folder), read_raw(spark, folder, "shop_states"))


def words_by_score(reviews: DataFrame) -> DataFrame:
    """For each word of a comment the unhappy (score 1, 2) and happy (4, 5) reviews with it, and how much larger
    its share of the unhappy ones is. Words are runs of letters in lower case. Equal rows count once."""
    low = F.col("review_score") <= 2
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}+"), 0), F.lower))
    texts = (reviews.where("review_score in (1, 2, 4, 5) and review_comment_message is not null").distinct()
             .select(low.alias("low"), words.alias("words")).where(F.size("words") > 0))
    totals = texts.agg(F.count_if("low").alias("_low"), F.count_if(~F.col("low")).alias("_high"))  # one row
    counts = texts.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
    ratio = F.try_divide(F.try_divide("low_reviews", "_low"), F.try_divide("high_reviews", "_high"))
    return counts.crossJoin(totals).select("word", "low_reviews", "high_reviews", ratio.alias("ratio"))


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that set the comments of unhappy customers apart."""
    return words_by_score(read_raw(spark, folder, "shop_reviews"))
