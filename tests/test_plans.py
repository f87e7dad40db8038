"""Shape of the physical plans: one parse, one shuffle, no Python in the flattening path."""

from __future__ import annotations

from conftest import tables_dir
from flatloom import jobs


def _final_plan(df) -> str:
    """The executed physical plan after adaptive re-planning (run ``df`` first)."""
    text = df._jdf.queryExecution().executedPlan().toString()
    if "Final Plan" in text:
        text = text.split("Final Plan")[1].split("Initial Plan")[0]
    return text


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_flat_offers_parse_keys_before_and_messages_after_the_shuffle(spark):
    df = jobs.flatten_offers(spark, tables_dir("sf0.001"))
    df.collect()
    plan = _final_plan(df)
    assert plan.count("from_json(") == 2
    full = plan.index("StructField(request.criteria.accountCodes")
    exchange = plan.index("Exchange hashpartitioning")
    keys_only = plan.index("from_json(ArrayType(StructType(StructField(request.transactionId,StringType,true)),true)")
    assert full < exchange < keys_only


def test_flat_offers_shuffle_only_to_choose_messages(spark):
    df = jobs.flatten_offers(spark, tables_dir("sf0.001"))
    df.collect()
    plan = _final_plan(df)
    hash_exchanges = plan.count("hashpartitioning(")
    assert hash_exchanges == 1, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_seat_feature_expressions_are_evaluated_once(spark):
    plan = _optimized(jobs.flatten_offers(spark, tables_dir("sf0.001")))
    assert plan.count("SEAT_OCCUPIED") == 1
    assert plan.count("paxReference = ") == 1


def test_scan_reads_only_needed_columns(spark):
    df = jobs.flatten_offers(spark, tables_dir("sf0.001"))
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    read_schema = formatted.split("ReadSchema: ")[1].split("\n")[0]
    assert "properties" not in read_schema and "body" in read_schema


def test_key_catalog_sorts_no_keys_in_one_task(spark):
    assert "Window" not in _optimized(jobs.kvp_key_catalog(spark, tables_dir("sf0.001")))


def test_the_choice_table_gathers_the_seats_of_a_message_once(spark):
    assert _optimized(jobs.customer_choice_table(spark, tables_dir("sf0.001"))).count(".seatRows") == 1


def test_bodies_are_read_in_small_batches(spark):
    conf = "spark.sql.parquet.columnarReaderBatchSize"
    for usual, expected in (("4096", 256), ("64", 64)):  # a smaller size stays
        spark.conf.set(conf, usual)
        jobs.captures(spark, tables_dir("sf0.001"))
        assert int(spark.conf.get(conf)) == expected
    spark.conf.unset(conf)
