"""Reports over chosen messages: traffic, prices, taxes, catalog usage and audits.

Each report reduces a message to the few values it needs with array functions
before any grouping, so the exchange carries small rows. Groupings keyed on a
possibly hot value (a sales city, a seat type) aggregate partially map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatloom.functions.columns import (
    ROW_PREFIX, SEAT_AVAILABLE, STATUS_DESCRIPTIONS, annotation_label, first_element,
    or_empty, price_decimal, seat_type_code,
)
from flatloom.plans.legs import ROW_KEY, leg_frame, unique_passengers
from flatloom.plans.seats import seat_maps, seats_of_maps

PLAIN_PRICE = r"^[0-9]+(\.[0-9]{1,2})?\z"
PRICE_FIELDS = ["price", "displayPrice", "displayTotal", "salePrice"]


def _len(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0))


def _sum_ints(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def leg_count(segments: Column) -> Column:
    """Number of seat maps (legs) over all segments; null lists count 0."""
    return _sum_ints(F.transform(or_empty(segments), lambda s: _len(s.seatMaps)))


def offers_by_sales_city(chosen: DataFrame) -> DataFrame:
    """Messages, passengers, segments, legs and pricings per sales city, with each city's share."""
    per_city = chosen.groupBy(F.col("salesCity").alias("sales_city")).agg(
        F.count("*").alias("messages"),
        F.sum(_len(F.col("passengers"))).cast("bigint").alias("passengers"),
        F.sum(_len(F.col("segments"))).cast("bigint").alias("segments"),
        F.sum(leg_count(F.col("segments"))).cast("bigint").alias("legs"),
        F.sum(_len(F.col("pricings"))).cast("bigint").alias("pricings"),
    )
    total = F.sum("messages").over(Window.partitionBy())
    return per_city.withColumn("share", F.col("messages") / total)


def passengers_keep_first(passengers: Column) -> Column:
    """Passenger entries where a repeated non-null id keeps its first entry; null ids stay."""
    indexed = F.transform(or_empty(passengers), lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    firsts = F.filter(
        indexed,
        lambda x: x.p.isNotNull() & (
            x.p.id.isNull() | ~F.exists(F.slice(or_empty(passengers), 1, x.i), lambda q: q.id.eqNullSafe(x.p.id))
        ),
    )
    return F.transform(firsts, lambda x: x.p)


def passenger_mix_by_pos(chosen: DataFrame) -> DataFrame:
    """Passenger-type pairs and contributing messages per point of sale and passenger type."""
    pax = chosen.select("transactionId", "merchandisingPos",
                        F.explode(passengers_keep_first(F.col("passengers"))).alias("_p"))
    pairs = pax.select("transactionId", "merchandisingPos", F.explode_outer("_p.ptcs").alias("ptc"))
    return pairs.groupBy(F.col("merchandisingPos").alias("merchandising_pos"), "ptc").agg(
        F.count("*").alias("passengers"),
        F.count_distinct("transactionId").alias("messages"),
    )


def leg_rows_of_message(passengers: Column, segments: Column) -> Column:
    """Rows a message gives in the request leg table: passenger types times legs."""
    types = _sum_ints(F.transform(unique_passengers(passengers), lambda p: _len(p.ptcs)))
    return types * leg_count(segments)


def response_seat_count(response_segments: Column) -> Column:
    return F.size(seats_of_maps(seat_maps(response_segments))).cast("bigint")


def annotation_count(pricings: Column) -> Column:
    return _sum_ints(F.transform(
        or_empty(pricings),
        lambda p: _sum_ints(F.transform(or_empty(p.optionalServices), lambda s: _len(s.annotations))),
    ))


def message_fanout_report(chosen: DataFrame) -> DataFrame:
    """Size and fan-out of each message, to find the ones that skew flattening."""
    sizes = chosen.select(
        "transactionId", "body_bytes",
        _len(F.col("passengers")).cast("int").alias("_passengers"),
        _len(F.col("segments")).cast("int").alias("_segments"),
        _len(F.col("pricings")).cast("int").alias("_pricings"),
        leg_rows_of_message(F.col("passengers"), F.col("segments")).alias("leg_rows"),
        response_seat_count(F.col("responseSegments")).alias("response_seats"),
        annotation_count(F.col("pricings")).alias("annotations"),
    )
    return sizes.select(
        "transactionId", "body_bytes", F.col("_passengers").alias("passengers"),
        F.col("_segments").alias("segments"), F.col("_pricings").alias("pricings"),
        "leg_rows", "response_seats", "annotations",
    )


def seat_map_consistency_audit(chosen: DataFrame) -> DataFrame:
    """Messages whose response segments or seat maps do not line up with the request's."""
    req, resp = F.col("segments"), F.col("responseSegments")
    n_req, n_resp = _len(req), _len(resp)
    common = F.least(n_req, n_resp)
    mismatch = F.exists(
        F.sequence(F.lit(0), common - 1),
        lambda i: _len(F.get(req, i).getField("seatMaps")) != _len(F.get(resp, i).getField("seatMaps")),
    )
    flagged = chosen.filter((n_req != n_resp) | ((common > 0) & mismatch))
    return flagged.select(
        "transactionId",
        n_req.cast("int").alias("request_segments"), n_resp.cast("int").alias("response_segments"),
        leg_count(req).cast("int").alias("request_legs"), leg_count(resp).cast("int").alias("response_legs"),
    )


def passenger_repeat_audit(chosen: DataFrame) -> DataFrame:
    """Passenger ids listed more than once in a message, and whether their types agree."""
    pax = or_empty(F.col("passengers"))
    ids = F.array_distinct(F.filter(F.transform(pax, lambda p: p.id), lambda i: i.isNotNull()))
    per_id = F.transform(ids, lambda pid: F.struct(
        pid.alias("passengerId"),
        F.size(F.filter(pax, lambda p: p.id == pid)).alias("entries"),
        (F.size(F.array_distinct(F.transform(F.filter(pax, lambda p: p.id == pid), lambda p: p.ptcs))) == 1)
        .alias("same_ptcs"),
    ))
    repeated = F.filter(per_id, lambda x: x.entries > 1)
    return chosen.select("transactionId", F.inline(repeated)).select(
        "transactionId", "passengerId", F.col("entries").cast("int").alias("entries"), "same_ptcs"
    )


def all_services(pricings: Column) -> Column:
    """Every optional service of every pricing, in pricing then service order."""
    return F.flatten(F.transform(or_empty(pricings), lambda p: or_empty(p.optionalServices)))


def price_text_audit(chosen: DataFrame) -> DataFrame:
    """Per price field and currency: values present, empty, malformed and missing."""
    services = chosen.select(F.col("displayCurrency").alias("currency"),
                             F.explode(all_services(F.col("pricings"))).alias("_s"))
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col("_s").getField(f).alias("v")) for f in PRICE_FIELDS])
    long = services.select("currency", F.inline(fields))
    v = F.col("v")
    return long.groupBy("field", "currency").agg(
        F.count(v).alias("values"),
        F.count_if(v == "").alias("empty"),
        F.count_if((v != "") & ~v.rlike(PLAIN_PRICE)).alias("invalid"),
        F.count_if(v.isNull()).alias("missing"),
    )


def seat_offers(chosen: DataFrame) -> DataFrame:
    """Pricings with an id of at least six characters and a service: code, price text, currency."""
    offers = chosen.select("transactionId", "displayCurrency", F.explode(or_empty(F.col("pricings"))).alias("_p"))
    offers = offers.filter((F.length("_p.pricingId") >= 6) & (F.size("_p.optionalServices") > 0))
    return offers.select(
        "transactionId", "displayCurrency",
        seat_type_code(F.col("_p.pricingId")).alias("code"),
        first_element("_p.optionalServices").getField("price").alias("price_text"),
    )


def offer_price_by_seat_type(chosen: DataFrame) -> DataFrame:
    """Offers, priced offers and the price range per seat type and currency."""
    offers = seat_offers(chosen).withColumns({
        "currency": F.upper(F.trim("displayCurrency")),
        "_price": price_decimal("price_text"),
    })
    return offers.groupBy("code", "currency").agg(
        F.count("*").alias("offers"),
        F.count("_price").alias("priced"),
        F.min("_price").cast("decimal(12,2)").alias("min_price"),
        F.max("_price").cast("decimal(12,2)").alias("max_price"),
        F.avg("_price").cast("double").alias("avg_price"),
    )


def approx_price_quantiles(chosen: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile price per seat type, from a mergeable quantile sketch."""
    offers = seat_offers(chosen).withColumn("_price", price_decimal("price_text").cast("double"))
    valid = offers.filter(F.col("_price").isNotNull())
    q = F.percentile_approx("_price", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("code").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def tax_by_country(chosen: DataFrame) -> DataFrame:
    """Tax lines of each pricing's first service per tax country and code."""
    first_services = chosen.select(
        F.explode(F.transform(or_empty(F.col("pricings")), lambda p: first_element(p.optionalServices))).alias("_s")
    )
    taxes = first_services.select(F.explode(or_empty(F.col("_s.taxes"))).alias("_t"))
    price = price_decimal(F.col("_t.displayPrice"), 18, 2)
    return taxes.groupBy(F.col("_t.country").alias("country"), F.col("_t.code").alias("code")).agg(
        F.count("*").alias("lines"),
        F.sum(price).cast("decimal(18,2)").alias("total_display"),
        F.count_if(price.isNull()).alias("invalid"),
    )


def row_annotations(chosen: DataFrame, row_prefix: str = ROW_PREFIX) -> DataFrame:
    """Row annotations of every service: message, pricing and service position, seat type, label, values."""
    pricings = chosen.select("transactionId", F.posexplode(or_empty(F.col("pricings"))).alias("os_id", "_p"))
    services = pricings.select("transactionId", "os_id", "_p.pricingId",
                               F.posexplode(or_empty(F.col("_p.optionalServices"))).alias("service_idx", "_s"))
    ann = services.select("transactionId", "os_id", "service_idx", "pricingId",
                          F.explode(or_empty(F.col("_s.annotations"))).alias("_a"))
    ann = ann.filter(F.col("_a")["name"].startswith(row_prefix))
    return ann.select(
        "transactionId", "os_id", "service_idx", "pricingId",
        annotation_label(F.col("_a")["name"], row_prefix).alias("label"),
        F.col("_a")["values"].alias("values"),
    )


def catalog_table_usage(chosen: DataFrame) -> DataFrame:
    """Per catalog table and seat type: services, messages, distinct rows used and bad values."""
    ann = row_annotations(chosen).filter(F.length("pricingId") >= 6).withColumn("code", seat_type_code("pricingId"))
    values = F.col("values")
    single = F.when(F.size(values) == 1, F.get(values, 0))
    row_value = F.when(single.rlike(r"^[0-9]+$"), single.try_cast("decimal(38,0)"))
    bad = values.isNull() | (F.size(values) != 1) | ~F.coalesce(single.rlike(r"^[0-9]+$"), F.lit(False))
    return ann.groupBy("label", "code").agg(
        F.count_distinct("transactionId", "os_id", "service_idx").alias("services"),
        F.count_distinct("transactionId").alias("messages"),
        F.count_distinct(row_value).alias("distinct_rows"),
        F.count_if(bad).alias("bad_values"),
    )


def approx_top_catalog_tables(chosen: DataFrame, k: int = 20) -> DataFrame:
    """The catalog tables that fire most often, at most ``k``, ranked by count.

    Labels form a small fixed domain, so each task folds its annotations into one
    counter per label before the exchange (a partial aggregate, the exact limit of
    a heavy-hitter sketch with one counter per label); the top k are taken with a
    bounded top-k, never a global sort.
    """
    counts = row_annotations(chosen).groupBy("label").agg(F.count("*").alias("est_count"))
    top = counts.orderBy(F.col("est_count").desc(), F.col("label").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("est_count").desc(), F.col("label").asc()))
    return top.withColumn("rank", rank.cast("int"))


def kvp_key_catalog(chosen: DataFrame) -> DataFrame:
    """Every scoped attribute key: where it is used and what kinds of values it takes."""
    entries = chosen.select("transactionId", F.explode(or_empty(F.col("matches"))).alias("_m"))
    num = F.col("_m").getField("value.numberValue")
    text = F.col("_m").getField("value.stringValue")
    per_key = entries.groupBy(F.col("_m.key").alias("key")).agg(
        F.count_distinct("transactionId").alias("messages"),
        F.count("*").alias("entries"),
        F.sum(_len(F.col("_m.references"))).cast("bigint").alias("references"),
        F.count_if(num.isNotNull()).alias("number_values"),
        F.count_if(num.isNull() & text.isNotNull()).alias("string_values"),
        F.count_distinct(F.coalesce(num, text)).alias("distinct_values"),
    )
    null_entries = entries.filter(F.col("_m.key").isNull()).agg(F.count("*").alias("null_key_entries"))
    return per_key.filter(F.col("key").isNotNull()).crossJoin(F.broadcast(null_entries))  # one row


def _status_seat_counts(maps: Column) -> Column:
    """(status seats, available seats) of some seat maps."""
    seats = seats_of_maps(maps)
    has_status = F.filter(seats, lambda s: F.exists(or_empty(s.features), lambda f: f.description.isin(*STATUS_DESCRIPTIONS)))
    available = F.filter(seats, lambda s: F.exists(or_empty(s.features), lambda f: f.description == F.lit(SEAT_AVAILABLE)))
    return F.struct(F.size(has_status).cast("bigint").alias("status_seats"),
                    F.size(available).cast("bigint").alias("available_seats"))


def flight_seat_snapshot(chosen: DataFrame) -> DataFrame:
    """Latest seat availability per flight departure, from the most recent message showing it."""
    def departure(s: Column) -> Column:
        return F.struct(s.flight.alias("flight"), F.substring(s.departureTime, 1, 10).alias("departure_date"),
                        s.originAirport.alias("origin"), s.destinationAirport.alias("destination"))

    segs = F.transform(or_empty(F.col("segments")), lambda s, i: F.struct(departure(s).alias("d"), i.alias("i")))
    complete = F.filter(segs, lambda x: x.d.flight.isNotNull() & x.d.departure_date.isNotNull()
                        & x.d.origin.isNotNull() & x.d.destination.isNotNull())
    firsts = F.filter(complete, lambda x, j: ~F.exists(F.slice(complete, 1, j), lambda y: y.d == x.d))
    rows = chosen.select("transactionId", "enqueued_at", "responseSegments", F.explode(firsts).alias("_x"))
    rows = rows.select(
        "transactionId", "enqueued_at", "_x.d.*",
        _status_seat_counts(or_empty(F.get(F.col("responseSegments"), F.col("_x.i")).getField("seatMaps")))
        .alias("_counts"),
    )
    latest = F.max_by(F.struct("_counts", "enqueued_at"), F.struct("enqueued_at", "transactionId"))
    keys = ["flight", "departure_date", "origin", "destination"]
    return rows.groupBy(*keys).agg(F.count("*").alias("observations"), latest.alias("_l")).select(
        *keys, "observations",
        F.col("_l._counts.status_seats").alias("status_seats"),
        F.col("_l._counts.available_seats").alias("available_seats"),
        F.col("_l.enqueued_at").alias("last_seen"),
    )


def exit_row_availability_check(chosen: DataFrame) -> DataFrame:
    """Per request leg, the reported exit-row seat count against free exit-row seats in its seat map."""
    segs = chosen.select("transactionId", "responseSegments", F.posexplode("segments").alias("seg_idx", "_seg"))
    legs = segs.select("transactionId", "responseSegments", "seg_idx",
                       F.posexplode("_seg.seatMaps").alias("seg_seatMaps_idx", "_leg"))
    own = F.get(F.get(F.col("responseSegments"), F.col("seg_idx")).getField("seatMaps"), F.col("seg_seatMaps_idx"))
    exit_rows = F.filter(or_empty(own.getField("seatRows")),
                         lambda r: F.exists(or_empty(r.features), lambda f: f.description == F.lit("EXIT_ROW")))
    free = F.filter(F.flatten(F.transform(exit_rows, lambda r: or_empty(r.seats))),
                    lambda s: F.exists(or_empty(s.features), lambda f: f.description == F.lit(SEAT_AVAILABLE)))
    counted = F.when(own.isNotNull(), F.size(free).cast("bigint"))
    out = legs.select("transactionId", "seg_idx", "seg_seatMaps_idx",
                      F.col("_leg.exitAvailableSeatCount").alias("reported"), counted.alias("counted"))
    return out.withColumn("agrees", F.col("reported") == F.col("counted"))


def missing_seat_maps_audit(chosen: DataFrame) -> DataFrame:
    """Passenger, type and segment rows whose request segment has no seat map list at all."""
    pax = chosen.select("transactionId", "segments", F.explode(unique_passengers(F.col("passengers"))).alias("_p"))
    types = pax.select("transactionId", "segments", F.col("_p.id").alias("passengerId"),
                       F.explode("_p.ptcs").alias("ptcs"))
    segs = types.select("transactionId", "passengerId", "ptcs", F.posexplode("segments").alias("seg_idx", "_seg"))
    return segs.filter(F.col("_seg.seatMaps").isNull()).select(
        "transactionId", "passengerId", "ptcs", "seg_idx",
        F.col("_seg.flight").alias("seg_flight"),
        F.col("_seg.originAirport").alias("seg_originAirport"),
        F.col("_seg.destinationAirport").alias("seg_destinationAirport"),
    )


def unpriced_status_features(response_segments: Column) -> Column:
    """Status features on seats whose pricing references are missing, null or empty."""
    seats = F.filter(seats_of_maps(seat_maps(response_segments)), lambda s: _len(s.pricingReferences) == 0)
    feats = F.flatten(F.transform(seats, lambda s: F.filter(or_empty(s.features),
                                                            lambda f: f.description.isin(*STATUS_DESCRIPTIONS))))
    return F.size(feats).cast("bigint")


def missing_pricing_audit(chosen: DataFrame) -> DataFrame:
    """Row keys whose message shows status seats without a pricing reference."""
    flagged = chosen.withColumn("unpriced_features", unpriced_status_features(F.col("responseSegments")))
    flagged = flagged.filter(F.col("unpriced_features") > 0).drop("responseSegments", "pricings", "matches")
    rows = leg_frame(flagged, carry=["unpriced_features"], per_ptc=False)
    return rows.select(*ROW_KEY, "unpriced_features")


def seat_types_present(chosen: DataFrame, known_codes: list[str]) -> DataFrame:
    """Seat type codes found on status seats, with seat and message counts and whether listed."""
    seats = chosen.select("transactionId", F.explode(seats_of_maps(seat_maps(F.col("responseSegments")))).alias("_s"))
    status = F.exists(or_empty(F.col("_s.features")), lambda f: f.description.isin(*STATUS_DESCRIPTIONS))
    pid = first_element("_s.pricingReferences").getField("pricingId")
    coded = seats.filter(status & pid.isNotNull()).select("transactionId", seat_type_code(pid).alias("code"))
    coded = coded.filter(F.col("code") != "")
    return coded.groupBy("code").agg(
        F.count("*").alias("seats"), F.count_distinct("transactionId").alias("messages"),
    ).withColumn("known", F.col("code").isin(*known_codes))


def key_uniqueness_audit(request_legs: DataFrame) -> DataFrame:
    """Rows, distinct row keys, keys held by several rows and the most rows on one key."""
    per_key = request_legs.groupBy(*ROW_KEY).agg(F.count("*").alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("max_rows_per_key"),
    )


def distinct_estimate(key: Column, lg_config_k: int = 12) -> Column:
    """Mergeable distinct-count estimate (a DataSketches HLL sketch per group).

    Exact while a group is small (the sketch keeps a list of hashed values), and
    about 1.6% relative standard error once it is large; partial sketches merge
    map-side, so a hot group never needs its values in one place.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k))


def approx_distinct_passengers_by_route(request_legs: DataFrame) -> DataFrame:
    """Per origin and destination: estimated distinct passengers and exact distinct legs."""
    keys = [F.col("seg_originAirport").alias("origin"), F.col("seg_destinationAirport").alias("destination")]
    legs = request_legs.select(*keys, *ROW_KEY).dropDuplicates(["origin", "destination"] + ROW_KEY)
    return legs.groupBy("origin", "destination").agg(
        distinct_estimate(F.xxhash64("transactionId", "passengerId")).alias("passengers"),
        F.count("*").alias("legs"),
    )


def sample_messages_by_city(chosen: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of about ``fraction`` of messages per sales city.

    Each message is kept when a hash of (seed, transaction id) falls below the
    fraction, so reruns agree. A city with none kept gets its lowest-hash message,
    found by a partial aggregate per city rather than a window over a hot city.
    """
    u = (F.xxhash64(F.lit(seed), F.col("transactionId")).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    scored = chosen.select("transactionId", F.col("salesCity").alias("sales_city"), "event_id", u.alias("_u"))
    kept = scored.filter(F.col("_u") < fraction)
    per_city = scored.groupBy("sales_city").agg(
        F.count_if(F.col("_u") < fraction).alias("_kept"),
        F.min_by(F.struct("transactionId", "event_id"), F.struct("_u", "transactionId")).alias("_first"),
    )
    fallback = per_city.filter(F.col("_kept") == 0).select(
        F.col("_first.transactionId").alias("transactionId"), "sales_city", F.col("_first.event_id").alias("event_id"),
    )
    return kept.select("transactionId", "sales_city", "event_id").unionByName(fallback).select(
        F.col("transactionId").alias("transaction_id"), "sales_city", "event_id"
    )
