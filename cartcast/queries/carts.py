"""Queries for cart labels, cart features and training tables."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import carts, retention
from cartcast.plans import exports, monitoring, refresh
from cartcast.queries import MID_MONTH, MONTH_END
from cartcast.sources.tables import load_table, get_table_path
from cartcast.storage import make_unique_path


def cart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product added to a cart by whether it was purchased in the same session."""
    return carts.cart_labels(load_table(spark, data_dir, "shop_events"))


def brand_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and total value of abandoned carts per brand."""
    return carts.brand_abandonment(load_table(spark, data_dir, "shop_events"))


def cart_purchase_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cart conversion across sessions by elapsed hour, to help choose an abandonment cutoff."""
    return retention.compute_purchase_delay_curve(
        load_table(spark, data_dir, "shop_events"), MONTH_END
    )


def engaged_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for users with a cart or purchase event."""
    return carts.engaged_user_events(load_table(spark, data_dir, "shop_events"))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per session for users with a cart or purchase event."""
    return carts.session_activity(load_table(spark, data_dir, "shop_events"))


def cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekday, category level and session activity features to each labelled cart."""
    return carts.cart_features(load_table(spark, data_dir, "shop_events"))


def point_in_time_cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time cart features, counting only session activity before the cart event."""
    return carts.point_in_time_features(
        carts.actions_with_prior_activity(load_table(spark, data_dir, "shop_events"))
    )


def feature_drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure feature and label drift between historical carts and this month's carts."""
    past_carts, events = (
        load_table(spark, data_dir, name) for name in ("past_carts", "shop_events")
    )
    return monitoring.write_feature_drift_report(
        past_carts, events, output_dir or make_unique_path(spark, "drift"), MONTH_END
    )


def null_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the carts that change if incomplete events are dropped before labelling instead of after."""
    return carts.null_policy_differences(load_table(spark, data_dir, "shop_events"))


def cart_labels_prior_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join carts from the second half of the month to each user's RFM segment as of mid-month."""
    return carts.carts_with_prior_segment(
        load_table(spark, data_dir, "shop_events"), MID_MONTH
    )


def export_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled carts, with session activity and customer segment, as CSV."""
    events = load_table(spark, data_dir, "shop_events")
    return exports.export_training_table(
        events, output_dir or make_unique_path(spark, "export"), MONTH_END
    )


def export_encoded_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training table as CSV with label-encoded categorical columns."""
    events = load_table(spark, data_dir, "shop_events")
    return exports.export_encoded_training_table(
        events, output_dir or make_unique_path(spark, "export"), MONTH_END
    )


def export_complete_carts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export labelled carts and their features, built from complete events only, as CSV."""
    events = load_table(spark, data_dir, "shop_events")
    return exports.export_complete_carts(
        events, output_dir or make_unique_path(spark, "export")
    )


def refresh_cart_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored cart labels with the feed's late-arriving purchases, new carts and corrections."""
    log_path = get_table_path(data_dir, "shop_events")
    feed = load_table(spark, data_dir, "event_feed")
    return refresh.refresh_cart_labels(
        spark, log_path, feed, output_dir or make_unique_path(spark, "labels")
    )
