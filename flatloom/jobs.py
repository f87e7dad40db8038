"""Jobs: each reads the tables in one folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``captures.parquet``, ``seat_types.parquet``, ...). Jobs are thin:
they read, pick the messages, and call the DataFrame-level plans in
``flatloom.plans``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatloom.functions.columns import capture_day
from flatloom.operators import nested
from flatloom.operators.nested import preview_rows
from flatloom.plans import (
    audits, catalog_rules, comparison, leaf_profile, legs, messages as msg_plans, offers, resends, schema_reports,
    seat_level, seats, tables,
)
from flatloom.plans import captures_reports as cap_reports
from flatloom.plans import message_reports as msg_reports
from flatloom.plans import selections as sel_plans
from flatloom.plans.options import FlattenOptions
from flatloom.plans.versions import OfferVersions
from flatloom.session import ensure_checkpoint_dir, work_path
from flatloom.sources import ingest
from flatloom.sources.captures import (
    avro_body_scan, avro_capture_scan, classify_bodies, explode_messages, read_capture_table,
    write_capture_files,
)
from flatloom.sources.message_schema import BODY_SCHEMA, KEY_SCHEMA
from flatloom.sources.sinks import land_captures, parquet_sink, read_back, read_landed_captures


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_capture_table(spark, table_path(tables_dir, "captures"))


def all_messages(spark: SparkSession, tables_dir: str, keep_body: bool = True, full: bool = True) -> DataFrame:
    """Every message of every ok body, copies included; ``full=False`` keeps only transaction ids."""
    schema = BODY_SCHEMA if full else KEY_SCHEMA
    return explode_messages(classify_bodies(captures(spark, tables_dir), schema=schema), keep_body=keep_body)


# Message columns that the request side of the flat tables is built from.
REQUEST = ("accountCodeList", "displayCurrency", "merchandisingPos", "salesCity", "passengers", "segments")


def chosen_messages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One message per transaction id, from the bytewise smallest body; parses only ``columns`` if any are named."""
    return msg_plans.choose_captured_messages(captures(spark, tables_dir), list(columns) or None)


def seat_codes(spark: SparkSession, tables_dir: str) -> list[str]:
    return seats.seat_type_codes(read_table(spark, tables_dir, "seat_types"))


def request_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.request_legs(chosen_messages(spark, tables_dir, *REQUEST))


def request_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.request_attribute_values(chosen_messages(spark, tables_dir, *REQUEST, "matches"))


def request_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.request_attributes(chosen_messages(spark, tables_dir, *REQUEST, "matches"))


def request_attributes_all_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.request_attributes(chosen_messages(spark, tables_dir, *REQUEST, "matches"), FlattenOptions(match="all"))


def seat_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seats.seat_availability(chosen_messages(spark, tables_dir, *REQUEST, "responseSegments"), seat_codes(spark, tables_dir))


def seat_availability_by_leg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seats.seat_availability(chosen_messages(spark, tables_dir, *REQUEST, "responseSegments"), seat_codes(spark, tables_dir),
                                   FlattenOptions(seat_scope="leg"))


def seat_availability_per_seat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seats.seat_availability(chosen_messages(spark, tables_dir, *REQUEST, "responseSegments"), seat_codes(spark, tables_dir),
                                   FlattenOptions(count_per_ptc=False))


def seat_flag_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seats.seat_flag_pivot(chosen_messages(spark, tables_dir, *REQUEST, "responseSegments"), seat_codes(spark, tables_dir))


def passenger_leg_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.passenger_leg_rows(chosen_messages(spark, tables_dir), seat_codes(spark, tables_dir))


def priced_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.priced_offers(chosen_messages(spark, tables_dir), seat_codes(spark, tables_dir))


def flatten_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.flatten_offers(chosen_messages(spark, tables_dir), seat_codes(spark, tables_dir))


def flatten_offers_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.flatten_offers(chosen_messages(spark, tables_dir), seat_codes(spark, tables_dir),
                                 FlattenOptions(keep_unmatched=True, keep_position=True))


def annotation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.annotation_pairs(chosen_messages(spark, tables_dir, "pricings"))


def equipment_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.equipment_attributes(chosen_messages(spark, tables_dir, "segments", "pricings"))


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_plans.dedupe_report(all_messages(spark, tables_dir, full=False))


# Feed health and capture events.

def classified_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures with each body's status; messages carry only their transaction id."""
    return classify_bodies(captures(spark, tables_dir), schema=KEY_SCHEMA)


def late_capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads no bodies: how late an event landed doesn't depend on them."""
    return cap_reports.late_capture_report(captures(spark, tables_dir).withColumn("capture_day", capture_day("capture_path")))


def capture_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap_reports.capture_volume_daily(classified_captures(spark, tables_dir))


def approx_distinct_transactions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap_reports.approx_distinct_transactions_daily(classified_captures(spark, tables_dir))


def body_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap_reports.body_to_text(captures(spark, tables_dir))


def quarantine_bad_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes bad bodies with their raw bytes to a quarantine table and lists them."""
    bad = cap_reports.quarantine_rows(classified_captures(spark, tables_dir))
    path = work_path(spark, "quarantine")
    parquet_sink(bad, path, "error", ["capture_day"])
    return read_back(spark, path, bad.schema).select("event_id", "capture_path", "enqueued_at", "reason", "body_bytes")


def ingest_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the captures as Avro files in dated folders, then ingests them from there.

    The ingest reads the capture files recursively (with or without extension),
    parses them with the declared schema, stores messages by day, quarantines bad
    bodies and records counts; it returns one status row per event.
    """
    root = work_path(spark, "ingest")
    write_capture_files(captures(spark, tables_dir), f"{root}/landing")
    landed = avro_capture_scan(spark, f"{root}/landing")
    result = ingest.ingest(spark, landed.drop("partition", "year", "month", "day"), f"{root}/out")
    return result.status


# Message-level reports.

def offers_by_sales_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.offers_by_sales_city(chosen_messages(spark, tables_dir, "salesCity", "passengers", "segments", "pricings"))


def passenger_mix_by_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.passenger_mix_by_pos(chosen_messages(spark, tables_dir, "merchandisingPos", "passengers"))


def message_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.message_fanout_report(chosen_messages(spark, tables_dir))


def seat_map_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.seat_map_consistency_audit(chosen_messages(spark, tables_dir))


def passenger_repeat_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.passenger_repeat_audit(chosen_messages(spark, tables_dir, "passengers"))


def price_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.price_text_audit(chosen_messages(spark, tables_dir, "displayCurrency", "pricings"))


def offer_price_by_seat_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.offer_price_by_seat_type(chosen_messages(spark, tables_dir, "displayCurrency", "pricings"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.approx_price_quantiles(chosen_messages(spark, tables_dir, "displayCurrency", "pricings"))


def tax_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.tax_by_country(chosen_messages(spark, tables_dir, "displayCurrency", "pricings"))


def catalog_table_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.catalog_table_usage(chosen_messages(spark, tables_dir, "pricings"))


def approx_top_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.approx_top_catalog_tables(chosen_messages(spark, tables_dir, "pricings"))


def kvp_key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.kvp_key_catalog(chosen_messages(spark, tables_dir, "matches"))


def flight_seat_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.flight_seat_snapshot(chosen_messages(spark, tables_dir))


def exit_row_availability_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.exit_row_availability_check(chosen_messages(spark, tables_dir))


def missing_seat_maps_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.missing_seat_maps_audit(chosen_messages(spark, tables_dir, *REQUEST))


def missing_pricing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.missing_pricing_audit(chosen_messages(spark, tables_dir))


def seat_types_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.seat_types_present(chosen_messages(spark, tables_dir, "responseSegments"), seat_codes(spark, tables_dir))


def key_uniqueness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.key_uniqueness_audit(request_legs(spark, tables_dir))


def approx_distinct_passengers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.approx_distinct_passengers_by_route(request_legs(spark, tables_dir))


def sample_messages_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg_reports.sample_messages_by_city(chosen_messages(spark, tables_dir))


def preview_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["transactionId", "passengerId", "seg_idx", "seg_seatMaps_idx", "resp_pricing_pricingId",
            "optionalServices_price"]
    return preview_rows(flatten_offers(spark, tables_dir).select(*cols), 20, cols)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every flattening stage, in one pass over the chosen messages."""
    return audits.stage_row_counts(chosen_messages(spark, tables_dir), seat_codes(spark, tables_dir))


def infer_message_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_reports.infer_message_schema(spark, classified_captures(spark, tables_dir))


def schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_reports.schema_history(spark, classified_captures(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_reports.schema_drift_report(classified_captures(spark, tables_dir))


def resend_diff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resends.resend_diff_report(all_messages(spark, tables_dir))


def price_change_by_resend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resends.price_change_by_resend(all_messages(spark, tables_dir))


def auto_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form leaves of every chosen message."""
    chosen = chosen_messages(spark, tables_dir).drop("body_bytes", "msg_pos", "partition_key")
    return nested.auto_flatten(chosen, ["transactionId"])


def profile_inferred_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores all messages with a schema inferred from them and describes every field."""
    return leaf_profile.profile_inferred_messages(classified_captures(spark, tables_dir), work_path(spark, "inferred"))


def compare_flat_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stricter attribute scope changes in the flat offer table, column by column."""
    ensure_checkpoint_dir(spark)
    chosen, codes = chosen_messages(spark, tables_dir).checkpoint(), seat_codes(spark, tables_dir)
    baseline = offers.flatten_offers(chosen, codes, FlattenOptions(keep_position=True))
    candidate = offers.flatten_offers(chosen, codes, FlattenOptions(keep_position=True, match="all"))
    return comparison.compare_tables(baseline, candidate, [*legs.ROW_KEY, "os_id"], work_path(spark, "flat_offer_differences"))


def catalog_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_rules.catalog_price_effect(chosen_messages(spark, tables_dir, "displayCurrency", "pricings"))


def catalog_rule_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_rules.catalog_rule_conditions(chosen_messages(spark, tables_dir, "matches", "pricings"))


def flat_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seat_level.flat_seats(chosen_messages(spark, tables_dir, "responseSegments", "pricings"))


def seat_fill_by_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seat_level.seat_fill_by_lead_time(chosen_messages(spark, tables_dir, "segments", "responseSegments", "pricings"))


def flatten_avro_files(spark: SparkSession, avro_dir: str, codes: list[str]) -> DataFrame:
    """Flattens Avro files of message bodies, with every attribute key and the leg fields, and stores the flat table."""
    ensure_checkpoint_dir(spark)
    chosen = msg_plans.choose_captured_messages(avro_body_scan(spark, avro_dir)).checkpoint()
    options = legs.with_keys_in_use(chosen, FlattenOptions(keys=None, leg_fields=True))
    path = work_path(spark, "flat_offers")
    flat = offers.flatten_offers(chosen, codes, options, extra=["capture_day"])
    tables.write_flat_table(spark, flat, path, codes, options=options)
    return read_back(spark, path, flat.schema).drop("capture_day")


# Seat purchases.

def customer_choice_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = chosen_messages(spark, tables_dir, "displayCurrency", "passengers", "segments", "responseSegments", "pricings")
    return seat_level.customer_choice_table(chosen, selections(spark, tables_dir))


def seat_price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seat_level.seat_price_response(customer_choice_table(spark, tables_dir))


def damaged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap_reports.damaged_transactions(classified_captures(spark, tables_dir), selections(spark, tables_dir))


def selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seat_selections")


def selection_offer_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_plans.selection_offer_match(selections(spark, tables_dir), chosen_messages(spark, tables_dir))


def seat_type_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_plans.seat_type_conversion(selections(spark, tables_dir), chosen_messages(spark, tables_dir),
                                          read_table(spark, tables_dir, "seat_types"))


def selection_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_plans.selection_revenue_daily(selections(spark, tables_dir), all_messages(spark, tables_dir, keep_body=False, full=False))


def selection_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_plans.selection_quality_audit(selections(spark, tables_dir), all_messages(spark, tables_dir, keep_body=False, full=False))


def selections_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_plans.selections_by_zone(selections(spark, tables_dir), read_table(spark, tables_dir, "seat_types"))


# The stored flat offer table.

def flat_rows_by_day(chosen: DataFrame, codes: list[str]) -> DataFrame:
    return offers.flatten_offers(chosen, codes, extra=["capture_day"])


def write_flat_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the flat table by capture day to a fresh folder, with its stage counts beside it, and reads it back."""
    codes = seat_codes(spark, tables_dir)
    path = work_path(spark, "flat_offers")
    chosen, counts = audits.observe_stages(chosen_messages(spark, tables_dir), codes)
    flat = flat_rows_by_day(chosen, codes)
    tables.write_flat_table(spark, flat, path, codes)
    tables.write_stage_counts(audits.observed_stages(spark, counts), path)
    return read_back(spark, path, flat.schema)


def busiest_capture_day(captured: DataFrame):
    """The capture day with the most capture rows; ties go to the earliest."""
    row = (captured.groupBy(capture_day("capture_path").alias("d")).count()
           .orderBy(F.col("count").desc(), F.col("d").asc()).first())
    return row["d"] if row else None


def reprocess_capture_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the table, rebuilds its busiest day in place and returns that day's rows."""
    ensure_checkpoint_dir(spark)
    codes = seat_codes(spark, tables_dir)
    path = work_path(spark, "flat_offers")
    chosen = chosen_messages(spark, tables_dir)
    flat = flat_rows_by_day(chosen, codes)
    tables.write_flat_table(spark, flat, path, codes)
    day = busiest_capture_day(captures(spark, tables_dir))
    rebuilt, counts = audits.observe_stages(chosen.filter(F.col("capture_day") == F.lit(day)), codes)
    tables.reprocess_day(spark, flat_rows_by_day(rebuilt.checkpoint(), codes), path, day, codes)
    tables.write_stage_counts(audits.observed_stages(spark, counts), path, day)
    return read_back(spark, path, flat.schema).filter(F.col("capture_day") == F.lit(day))


def upsert_flat_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the table from the earlier half of the captures, then merges the later half; readers see either state."""
    captured = captures(spark, tables_dir)
    # A mergeable quantile sketch finds the split instant in bounded memory; any instant
    # gives the same final table, only the split between build and merge moves.
    cut = captured.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5, 10000).alias("m")).first()["m"]
    table = OfferVersions(spark, work_path(spark, "flat_offers"), seat_codes(spark, tables_dir))
    half = F.when(F.unix_micros("landed_at") <= F.lit(cut), F.lit(1)).otherwise(F.lit(2))
    table.merge(captured.filter(half == 1), half)
    table.merge(captured, half)
    return table.read()


def flat_offer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the flat offer table in a version per capture day and tells what each day changed.

    All days but the last are merged at once, as when a table is first filled; the last follows on its own.
    """
    captured = captures(spark, tables_dir)
    table = OfferVersions(spark, work_path(spark, "flat_offer_versions"), seat_codes(spark, tables_dir))
    day = capture_day("capture_path")
    last = captured.select(F.max(day)).first()[0]
    table.merge(captured.filter(day < F.lit(last)), day)
    table.merge(captured, day)
    return table.history().withColumn("capture_day", F.to_date("batch")).select(
        "version", "capture_day", "flat_rows", "transactions", "new_transactions", "changed_transactions", "dropped_transactions")


def flatten_offers_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands captures by day, then flattens the second to third capture days reading only those days."""
    captured = captures(spark, tables_dir)
    days = [r["d"] for r in captured.select(capture_day("capture_path").alias("d")).where(F.col("d").isNotNull())
            .distinct().orderBy("d").limit(3).collect()]
    root = work_path(spark, "landed")
    land_captures(captured, root)
    first, *_, last = days[1:] * 2 or days * 2 or [date.max] * 2  # without a dated file there is nothing to read
    ranged = read_landed_captures(spark, root, first, last)
    chosen = msg_plans.choose_captured_messages(ranged)
    return offers.flatten_offers(chosen, seat_codes(spark, tables_dir))
