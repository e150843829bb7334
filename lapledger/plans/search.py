"""Track name search and duplicate driver detection jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from lapledger.operators import search
from lapledger.operators.calls import filter_calls_by_name
from lapledger.sources.inputs import Inputs


def _search_calls(inputs: Inputs) -> DataFrame:
    return (
        filter_calls_by_name(inputs.calls, "search_track")
        .withColumnRenamed("arg_text", "term")
        .dropna()
    )


def trigram_search(
    spark: SparkSession, data_dir: str, *, threshold: float = search.SEARCH_THRESHOLD
) -> DataFrame:
    """Fuzzy-match search terms to track names by trigram similarity."""
    inputs = Inputs(spark, data_dir)
    terms = _search_calls(inputs).select("term").distinct()
    return search.trigram_search(
        terms, search.track_names(inputs.rounds), "track_name", threshold
    )


def pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track names that contain each search term, with the term's search count."""
    inputs = Inputs(spark, data_dir)
    terms = (
        _search_calls(inputs)
        .groupBy("term")
        .agg(count_distinct("seq").alias("searches"))
    )
    matches = search.pattern_search(
        terms, search.track_names(inputs.rounds), "track_name"
    )
    return matches.select("term", "track_id", "track_name", "searches")


def similar_driver_names(
    spark: SparkSession, data_dir: str, *, threshold: float = search.DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find pairs of drivers with near-duplicate names."""
    return search.similar_driver_names(Inputs(spark, data_dir).drivers, threshold)


def duplicate_driver_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = search.DUPLICATE_THRESHOLD
) -> DataFrame:
    """Group duplicate driver records under a canonical driver ID."""
    return search.duplicate_driver_groups(Inputs(spark, data_dir).drivers, threshold)
