"""Jobs that follow visitors over time: visits, what became of scores, training sets, shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators.balance import balanced_sample
from shopstream.operators.decode import decode_events
from shopstream.operators.features import FEATURE_NAMES
from shopstream.operators.outcomes import score_outcomes
from shopstream.operators.paths import chance_to_buy, page_links
from shopstream.operators.shift import feature_shift, value_counts
from shopstream.operators.visits import first_copies, user_visits
from shopstream.plans.models import stored_snapshots
from shopstream.plans.serving import busiest_key_state
from shopstream.plans.topic import decode_topic_events, topic_session_features, topic_session_features_by_batch
from shopstream.session import stored
from shopstream.sources.tables import read_table


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's visits, parted by pauses of over 30 minutes, with landing page and revenue."""
    return user_visits(read_table(spark, folder, "topic_messages"))


def served_score_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The score of each session window without a purchase, and the purchase that followed within 30 minutes."""
    key, _ = busiest_key_state(spark, folder)
    return score_outcomes(decode_topic_events(spark, folder), stored_snapshots(spark, folder), key)


def buyer_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """All feature rows of buyers and as many others, weighted to stand for the whole table."""
    return balanced_sample(stored(topic_session_features(spark, folder), "balanced"), ["window_start", "session_id"]) \
        .select("window_start", "session_id", *FEATURE_NAMES, "label", "weight")


def hourly_feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's feature quantiles and their distance from the day before."""
    counts = stored(value_counts(topic_session_features_by_batch(spark, folder), FEATURE_NAMES), "value-counts")
    return feature_shift(counts)


def purchase_chance_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """For every page, the chance that a visitor who is on it goes on to buy in the same visit."""
    events = decode_events(first_copies(read_table(spark, folder, "topic_messages")))
    return chance_to_buy(page_links(stored(events, "visit-events")))
