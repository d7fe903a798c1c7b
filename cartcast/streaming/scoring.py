"""Streaming model inference for cart events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.events import CART, has_event_type
from cartcast.models.learners import PurchaseModel
from cartcast.operators.carts import with_cart_attributes
from cartcast.operators.cleaning import complete_events
from cartcast.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from cartcast.streaming.sinks import start_stream

CART_SCORES_SCHEMA = build_schema(
    event_seq=BIGINT,
    brand=STRING,
    price=DOUBLE,
    event_weekday=INT,
    category_code_level1=STRING,
    category_code_level2=STRING,
    score=DOUBLE,
    predict=INT,
)


def start_scoring(
    events: DataFrame, model_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the purchase probability of every complete cart event to the ``cart_scores`` table.

    ``model_dir`` must contain a model trained on the ``CART_EVENT_ONLY`` features. The query is stateless and
    needs no shuffle, and the file sink commits each micro-batch exactly once.
    """
    carts = with_cart_attributes(complete_events(events).filter(has_event_type(CART)))
    model = PurchaseModel.load(events.sparkSession, model_dir)
    scored = model.transform(carts.withColumn("price", col("price").cast("double")))
    writer = (
        scored.select(*CART_SCORES_SCHEMA.names)
        .writeStream.format("parquet")
        .option("path", f"{output_dir}/cart_scores")
    )
    return start_stream(writer, f"{output_dir}/_checkpoint", every)
