"""Campaign spend on the live impression stream: hourly windows, budgets and pacing.

Rows are deduplicated against a persisted arrival log, so files may arrive out of order or late.
Totals and balances are stored in tables and updated by the batch operators, so a hot campaign
is pre-aggregated or split as it is in a batch job, and never tied to one state partition.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    struct,
    unix_date,
    when,
    zip_with,
)

from slotwise.concurrency import run_concurrently
from slotwise.functions.calendar import HOURS_PER_DAY
from slotwise.functions.pacing import Pacer, SmoothedPacer, pacer_states
from slotwise.operators import traffic
from slotwise.operators.budget_gate import apply_budget_gate
from slotwise.operators.campaign_days import (
    CAMPAIGN_DAY,
    accepted_spend,
    aggregate_hourly_arrays,
    paced_campaigns,
)
from slotwise.operators.skew import lookup_join
from slotwise.sources import files
from slotwise.sources.tables import read_table, stream_table
from slotwise.sources.workspace import resolve_output_dir, stage
from slotwise.streaming.sinks import AppendTable, ArrivalLog, MergedTable, run_stream

logger = logging.getLogger(__name__)

# Windows are partitioned into periods of this many hours. A micro-batch rewrites only affected periods.
PERIOD_HOURS = 4
CHARGE_ORDER = ("logged_at", "impression_id")

WINDOW_SCHEMA = """
    campaign_id string, window_start timestamp_ntz, impressions bigint, clicks bigint,
    spend double, ctr double, avg_cpc double, period int
"""
BALANCE_SCHEMA = """
    campaign_id string, accepted bigint, refused bigint, spend double, pacing_multiplier double,
    last_charge struct<logged_at: timestamp_ntz, impression_id: bigint>,
    hourly_spend array<double>, day date
"""


def _stream_impressions(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    files_per_batch: int | None,
    *columns: str,
) -> tuple[DataFrame, ArrivalLog]:
    """Return the impression stream and its arrival log."""
    stream = stream_table(spark, data_dir, "ad_impressions", files_per_batch)
    stream = stream.select(*CHARGE_ORDER, "campaign_id", "bid_amount", *columns)
    return stream, ArrivalLog.of(stream, folder, "impression_id", "logged_at")


def _period(time_column: str) -> Column:
    epoch_hours = unix_date(col(time_column).cast("date")) * HOURS_PER_DAY + hour(
        time_column
    )
    return floor(epoch_hours / PERIOD_HOURS).cast("int")


def _merge_windows(stored: DataFrame, impressions: DataFrame) -> DataFrame:
    windows = traffic.hourly_windows(impressions, earlier=stored)
    return windows.withColumn("period", _period("window_start"))


def stream_campaign_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    late_after_minutes: int = traffic.LATE_AFTER_MINUTES,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate each campaign's hourly spend and clicks into ``campaign_windows``.

    Impressions logged too long after they were shown go to ``late_impressions`` instead. Their
    count is logged and saved in ``late.json``. No other row is dropped, however late its file arrives.
    """
    folder = resolve_output_dir(spark, output_dir, "stream_campaign_windows")
    stream, arrivals = _stream_impressions(
        spark, data_dir, folder, files_per_batch, "shown_at", "click"
    )
    windows_table = MergedTable(folder, "campaign_windows", WINDOW_SCHEMA, "period")
    late_table = AppendTable(folder, "late_impressions", "impression_id bigint")
    is_late = traffic.is_late(late_after_minutes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_impressions = arrivals.admit(batch_df, batch_id)
        on_time = new_impressions.where(~is_late).withColumn(
            "period", _period("shown_at")
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: windows_table.update(on_time, batch_id, _merge_windows),
            lambda: late_table.append(new_impressions.where(is_late), batch_id),
        )

    run_stream(stream, folder, process_batch, interval)
    late_count = late_table.read(spark).count()
    logger.info("%d impressions have come too late to be counted", late_count)
    files.write_json(
        spark, files.join_path(folder, "late.json"), {"late_impressions": late_count}
    )
    return windows_table.read(spark).drop("period")


def _build_charges(impressions: DataFrame, budgets: DataFrame) -> DataFrame:
    priced = impressions.where(col("bid_amount") >= 0)
    charges = priced.select(
        *CAMPAIGN_DAY, *CHARGE_ORDER, col("bid_amount").alias("price")
    )
    return lookup_join(charges, budgets, ["campaign_id"], "inner")


def _apply_charges_in_order(
    pacer: Pacer,
    arrivals: ArrivalLog,
    budgets: DataFrame,
    stored: DataFrame,
    charges: DataFrame,
) -> DataFrame:
    """Apply charges to the stored balances.

    An out-of-order charge can change later budget decisions, so the affected campaign-day is
    replayed from the arrival log.
    """
    sort_key = struct(*CHARGE_ORDER)
    bounds = charges.groupBy(*CAMPAIGN_DAY).agg(
        F.min(sort_key).alias("first_new"), F.max(sort_key).alias("last_new")
    )
    bounds = stage(
        bounds.join(stored.select(*CAMPAIGN_DAY, "last_charge"), CAMPAIGN_DAY, "full")
    )
    replay_keys = bounds.where(col("first_new") < col("last_charge")).select(
        *CAMPAIGN_DAY
    )
    if days := [row.day for row in replay_keys.select("day").distinct().collect()]:
        full_day_charges = _build_charges(
            arrivals.of_days(charges.sparkSession, days), budgets
        )
        replayed = lookup_join(full_day_charges, replay_keys, CAMPAIGN_DAY, "left_semi")
        charges = stage(
            lookup_join(charges, replay_keys, CAMPAIGN_DAY, "left_anti").unionByName(
                replayed
            )
        )
        stored = lookup_join(stored, replay_keys, CAMPAIGN_DAY, "left_anti")

    last_charges = bounds.select(
        *CAMPAIGN_DAY, greatest("last_charge", "last_new").alias("last_charge")
    )
    return _update_balances(pacer, stored.drop("last_charge"), charges, last_charges)


def _update_balances(
    pacer: Pacer, stored: DataFrame, charges: DataFrame, last_charges: DataFrame
) -> DataFrame:
    with_prior_spend = lookup_join(
        charges, stored.select(*CAMPAIGN_DAY, "spend"), CAMPAIGN_DAY
    )
    with_prior_spend = with_prior_spend.fillna({"spend": 0.0})
    decisions = apply_budget_gate(
        with_prior_spend, CAMPAIGN_DAY, CHARGE_ORDER, already_spent="spend"
    )
    measures = {
        "tried": count("*"),
        "taken": count_if("accepted"),
        "paid": accepted_spend(),
    }
    deltas = aggregate_hourly_arrays(
        decisions, [*CAMPAIGN_DAY, "budget"], hour("logged_at"), measures
    )

    def sum_array(values: Column | str, data_type: str) -> Column:
        return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)

    def add_to_stored(name: str, amount: Column) -> Column:
        return coalesce(name, lit(0)) + amount

    hourly_spend = coalesce(
        zip_with("hourly_spend", "paid", lambda a, b: a + b), "paid"
    )
    last_hour = hour("last_charge.logged_at")
    state = get(pacer_states(pacer, hourly_spend, col("budget")), last_hour - 1)
    updates = {
        "accepted": add_to_stored("accepted", sum_array("taken", "long")),
        "refused": add_to_stored(
            "refused", sum_array("tried", "long") - sum_array("taken", "long")
        ),
        "spend": sum_array(hourly_spend, "double"),
        "pacing_multiplier": coalesce(state["multiplier"], lit(1.0)),
        "hourly_spend": hourly_spend,
    }
    is_unchanged = col("tried").isNull()
    merged = last_charges.join(stored, CAMPAIGN_DAY, "left").join(
        deltas, CAMPAIGN_DAY, "left"
    )
    return merged.select(
        *CAMPAIGN_DAY,
        "last_charge",
        *[
            when(is_unchanged, col(name)).otherwise(v).alias(name)
            for name, v in updates.items()
        ],
    )


def stream_budget_pacing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    alpha: float = SmoothedPacer.alpha,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enforce daily budgets and keep each campaign's pacing multiplier up to date.

    Impressions are charged in ``logged_at`` order, regardless of file arrival order. The
    ``campaign_pacing`` table holds running totals per campaign-day, with the multiplier that was in
    effect at the latest impression.
    """
    folder = resolve_output_dir(spark, output_dir, "stream_budget_pacing")
    stream, arrivals = _stream_impressions(spark, data_dir, folder, files_per_batch)
    balances_table = MergedTable(folder, "campaign_pacing", BALANCE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        campaigns = read_table(batch_df.sparkSession, data_dir, "campaigns")
        budgets = paced_campaigns(campaigns).drop("click_value")
        merge = partial(
            _apply_charges_in_order, SmoothedPacer(alpha=alpha), arrivals, budgets
        )
        balances_table.update(
            _build_charges(arrivals.admit(batch_df, batch_id), budgets), batch_id, merge
        )

    run_stream(stream, folder, process_batch, interval)
    return balances_table.read(spark).select(
        *CAMPAIGN_DAY, "accepted", "refused", "spend", "pacing_multiplier"
    )
