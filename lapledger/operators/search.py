"""Track name search and duplicate driver detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    when,
)

from lapledger.functions.text import substrings
from lapledger.operators.components import connected_components
from lapledger.operators.similarity import (
    similarity_edges,
    similarity_join,
    similarity_self_join,
    with_trigram_set,
)
from lapledger.operators.skew import salted_join, with_group_aggregates
from lapledger.scratch import checkpoint

SEARCH_THRESHOLD = 0.3
DUPLICATE_THRESHOLD = 0.7

# Length of the n-gram used to look up a term in the inverted index.
_PROBE_LENGTH = 3


def track_names(rounds: DataFrame) -> DataFrame:
    """Return the distinct names under which each track appears in the calendar."""
    return rounds.select("track_id", "track_name").dropna().distinct()


def trigram_search(
    terms: DataFrame, df: DataFrame, column: str, threshold: float = SEARCH_THRESHOLD
) -> DataFrame:
    """Join each ``term`` to the rows whose ``column`` matches it by trigram similarity."""
    queries = with_trigram_set(terms, "term")
    corpus = with_trigram_set(df, column)
    return (
        similarity_join(queries, corpus, threshold)
        .join(
            queries.select(*terms.columns, col("set_id").alias("set_id_a")), "set_id_a"
        )
        .join(corpus.select(*df.columns, col("set_id").alias("set_id_b")), "set_id_b")
        .select(*terms.columns, *df.columns, "shared", "similarity")
    )


def pattern_search(terms: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Join each distinct ``term`` to the rows whose ``column`` contains it, ignoring case.

    A text that contains a term contains all its n-grams. Candidates are therefore limited to the
    texts that have the term's rarest n-gram, and are then checked against the full term.
    """
    text, term = lower(column), lower("term")
    ngrams = [substrings(text, length) for length in range(1, _PROBE_LENGTH + 1)]
    index = df.withColumn("probe", explode(concat(array(lit("")), *ngrams)))
    index = checkpoint(index)

    is_short = F.length(term) < _PROBE_LENGTH
    probes = when(is_short, array(term)).otherwise(substrings(term, _PROBE_LENGTH))
    terms = checkpoint(terms.withColumn("term_id", monotonically_increasing_id()))
    rarest_probes = (
        salted_join(
            terms.select("term_id", explode(probes).alias("probe")),
            index.groupBy("probe").count(),
            ["probe"],
            "left",
            spread_by="term_id",
        )
        .groupBy("term_id")
        .agg(F.min(struct("count", "probe"))["probe"].alias("probe"))
    )
    return (
        terms.join(rarest_probes, "term_id")
        .join(index, "probe")
        .filter(contains(text, term))
        .drop("probe", "term_id")
    )


def _driver_name_trigrams(drivers: DataFrame) -> DataFrame:
    return with_trigram_set(drivers.select("id", "full_name", "birthdate"), "full_name")


def similar_driver_names(
    drivers: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return all pairs of drivers with similar names, flagging those with the same birthdate."""
    trigrams = _driver_name_trigrams(drivers)
    left, right = (
        trigrams.select("set_id", "id", "birthdate").toDF(
            f"set_id_{s}", f"driver_{s}", f"born_{s}"
        )
        for s in "ab"
    )
    left_matches = left.join(similarity_self_join(trigrams, threshold), "set_id_a")
    pairs = salted_join(left_matches, right, ["set_id_b"], spread_by="driver_a")
    same_birthdate = (col("born_a") == col("born_b")).eqNullSafe(True)
    return pairs.filter(col("driver_a") < col("driver_b")).select(
        "driver_a", "driver_b", "similarity", same_birthdate.alias("same_birthdate")
    )


def _duplicate_links(drivers: DataFrame, threshold: float) -> DataFrame:
    """Return enough edges to connect all drivers with similar names and compatible birthdates.

    Drivers with equal trigrams and birthdates link to the one with the lowest id, and only that
    representative is compared with others. A name registered a million times thus yields only a
    million edges.
    """
    trigrams = _driver_name_trigrams(drivers).withColumn(
        "identity", struct("set_id", "birthdate")
    )
    first_id = F.min("id").alias("first_id")
    with_first_id = checkpoint(
        with_group_aggregates(trigrams, ["identity"], first_id, spread_by="id")
    )
    representatives = with_first_id.filter(
        col("id") == col("first_id")
    ).withColumnRenamed("birthdate", "block")
    return with_first_id.select("id", "first_id").union(
        similarity_edges(representatives, threshold)
    )


def duplicate_driver_groups(
    drivers: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return every driver with the lowest id and the size of their duplicate group.

    Two registrations are linked if their names are similar and their birthdates are equal or one
    is null. Each group is a connected component of the resulting graph.
    """
    components = connected_components(_duplicate_links(drivers, threshold))
    driver_groups = drivers.join(components, col("id") == col("node"), "left").select(
        col("id").alias("driver_id"), coalesce("component", "id").alias("group_id")
    )
    size = count("*").alias("group_size")
    return with_group_aggregates(
        driver_groups, ["group_id"], size, spread_by="driver_id"
    ).select("driver_id", "group_id", "group_size")
