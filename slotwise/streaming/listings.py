"""Generate sponsored listings from the ad request stream."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.models.click_model import ClickModel
from slotwise.models.listings import LISTING_COLUMNS, Ranker
from slotwise.operators import ad_requests
from slotwise.operators.auction import AuctionRules
from slotwise.sources.tables import stream_table
from slotwise.sources.workspace import resolve_output_dir, stage
from slotwise.streaming.sinks import AppendTable, ArrivalLog, run_stream

LISTING_SCHEMA = """
    request_id bigint, position int, restaurant string, predicted_ctr double, price double
"""
REASON_SCHEMA = "request_id bigint, reason string"


def stream_sponsored_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
    reserve_price: float = AuctionRules.reserve_price,
    increment: float = AuctionRules.increment,
    slots: int | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score, rank and price each ad request once, as it arrives.

    Appends to ``listings``, ``rejected_requests`` (invalid) and ``dropped_requests`` (all predicted
    CTRs are 0). Requests are deduplicated against the ``arrivals`` table, however late they arrive.
    """
    model = ClickModel.load(spark, model_dir or data_dir)
    ranker = Ranker.open(spark, data_dir, model, store_dir)
    rules = AuctionRules(reserve_price, increment, slots)
    folder = resolve_output_dir(spark, output_dir, "stream_sponsored_listings")
    stream = stream_table(spark, data_dir, "ad_requests", files_per_batch)
    arrivals = ArrivalLog.of(stream, folder, "request_id", "requested_at")
    listings_table = AppendTable(folder, "listings", LISTING_SCHEMA)
    rejected_table = AppendTable(folder, "rejected_requests", REASON_SCHEMA)
    dropped_table = AppendTable(folder, "dropped_requests", REASON_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = arrivals.admit(batch_df, batch_id).drop("day")
        scored = stage(ranker.rate(ad_requests.valid_requests(requests)))
        listings_table.append(
            ad_requests.price_listings(scored, rules).select(*LISTING_COLUMNS), batch_id
        )
        rejected_table.append(ad_requests.rejected_requests(requests), batch_id)
        dropped_table.append(ad_requests.zero_ctr_requests(scored), batch_id)

    run_stream(stream, folder, process_batch, interval)
    return listings_table.read(spark)
