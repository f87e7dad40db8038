"""Plain-Python models of the seat-level, catalog and capture reports; see ``brute``."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

from brute import (
    EXTRA_NAMES, ROW_PREFIX, SEGMENT_FIELDS, all_messages, annotation_label, attributes, availability, chosen, contributions,
    dec, features_of, inferred_schema, leg_rows, lst, parse_body,
)


def typed(pricing_id):
    return pricing_id[3:6] if isinstance(pricing_id, str) and len(pricing_id) >= 6 else None


def currency_of(m):
    c = m.get("request.criteria.displayCurrency")
    return c.strip(" ").upper() if isinstance(c, str) else None


def first_price(pricing):
    services = lst((pricing or {}).get("optionalServices"))
    return (services[0] or {}).get("price") if services else None


def pricing_of_seat(seat):
    refs = lst(seat.get("pricingReferences"))
    return (refs[0] or {}).get("pricingId") if refs else None


def flat_seats(rows):
    out = []
    for t, (r, m) in chosen(rows).items():
        prices = {}
        for p in lst(m.get("response.pricings")):
            prices.setdefault((p or {}).get("pricingId"), first_price(p))
        prices.pop(None, None)
        texts = lambda x: None if x.get("features") is None else tuple((f or {}).get("description") for f in x["features"])
        for i, s in enumerate(lst(m.get("response.segments"))):
            for j, sm in enumerate(lst((s or {}).get("seatMaps"))):
                for k, row in enumerate(lst((sm or {}).get("seatRows"))):
                    for n, seat in enumerate(lst((row or {}).get("seats"))):
                        found, pid = features_of(seat or {}), pricing_of_seat(seat or {})
                        out.append((t, i, j, k, n, row.get("id"), seat.get("seatId"), texts(row), texts(seat),
                                    "SEAT_AVAILABLE" in found, "SEAT_OCCUPIED" in found, pid, typed(pid), prices.get(pid)))
    return out


def seat_fill(rows):
    messages, per = chosen(rows), defaultdict(lambda: [set(), 0, 0])
    for t, i, *_, available, occupied, _, code, _ in flat_seats(rows):
        event, m = messages[t]
        segments = lst(m.get("request.criteria.segments"))
        text = ((segments[i] or {}).get("departureTime") or "")[:10] if i < len(segments) else ""
        try:
            day = dt.datetime.strptime(text, "%Y-%m-%d").date()
        except ValueError:
            continue
        if code is not None and (available or occupied):
            own = per[(day - event["enqueued_at"].date()).days, code]
            own[0].add(t)
            own[1] += 1
            own[2] += available
    return [(*k, len(ids), n, free, free / n) for k, (ids, n, free) in per.items()]


def customer_choices(rows, sales):
    bought = {}
    for s in sorted(sales, key=lambda s: s["selection_id"]):
        if s["passenger_id"] is not None:
            bought.setdefault((s["transaction_id"], s["passenger_id"], s["seg_idx"]), s["pricing_id"][3:6])
    out = []
    for t, (r, m) in chosen(rows).items():
        prices = defaultdict(list)
        for p in lst(m.get("response.pricings")):
            if typed((p or {}).get("pricingId")) is not None:
                prices[typed(p["pricingId"])].append(dec(first_price(p)))
        lowest = {c: min((x for x in p if x is not None), default=None) for c, p in prices.items()}
        response = lst(m.get("response.segments"))
        for pax, i in {(x["passengerId"], x["seg_idx"]) for x in leg_rows(t, m)}:
            seats = [(typed(pricing_of_seat(s or {})), features_of(s or {})) for sm in (
                lst((response[i] or {}).get("seatMaps")) if i < len(response) else [])
                for row in lst((sm or {}).get("seatRows")) for s in lst((row or {}).get("seats"))]
            for c, price in lowest.items():
                own = [f for code, f in seats if code == c and {"SEAT_AVAILABLE", "SEAT_OCCUPIED"} & set(f)]
                cheaper = None if price is None else sum(p is not None and p < price for p in lowest.values())
                out.append((t, pax, i, c, currency_of(m), price, len(own), sum("SEAT_AVAILABLE" in f for f in own), cheaper,
                            bought.get((t, pax, i)) == c))
    return out


def price_response(rows, sales):
    offers = defaultdict(list)
    for *_, code, currency, price, _, free, _, sold in customer_choices(rows, sales):
        if price is not None and free > 0:
            offers[code, currency].append((price, sold))
    out = []
    for kind, own in offers.items():
        bands = defaultdict(list)
        for price, sold in own:
            bands[1 + 5 * sum(p < price for p, _ in own) // len(own)].append((price, sold))
        out += [(*kind, band, len(b), sum(s for _, s in b), sum(s for _, s in b) / len(b), min(b)[0], max(b)[0])
                for band, b in bands.items()]
    return out


def fired(annotations):
    return {(a["name"][18:21], int(a["values"][0])) for a in annotations if isinstance(a, dict)
            and str(a.get("name")).startswith(ROW_PREFIX) and len(lst(a.get("values"))) == 1
            and re.fullmatch("[0-9]{1,18}", str(a["values"][0]))}


def price_effect(rows):
    offers = []
    for t, (r, m) in chosen(rows).items():
        for p in lst(m.get("response.pricings")):
            price, code = dec(first_price(p)), typed((p or {}).get("pricingId"))
            if code is not None and price:
                offers.append((t, code, currency_of(m), float(price), fired(lst(p["optionalServices"][0].get("annotations")))))
    usual, per = defaultdict(list), defaultdict(list)
    for _, code, currency, price, _ in offers:
        usual[code, currency].append(price)
    for t, code, currency, price, rows_ in offers:
        for row in rows_:
            per[row].append((t, price * len(usual[code, currency]) / sum(usual[code, currency])))
    return [(*row, len(x), len({t for t, _ in x}), sum(p for _, p in x) / len(x), min(p for _, p in x), max(p for _, p in x))
            for row, x in per.items()]


def rule_conditions(rows):
    pairs, by_row, by_attribute, n = Counter(), Counter(), Counter(), 0
    for t, (r, m) in chosen(rows).items():
        n += 1
        own = fired([a for p in lst(m.get("response.pricings")) for s in lst((p or {}).get("optionalServices"))
                     for a in lst((s or {}).get("annotations"))])
        found = set()
        for e in lst(m.get("request.criteria.optionalServiceMatches")):
            value = (e or {}).get("value.numberValue")
            value = (e or {}).get("value.stringValue") if value is None else str(value)
            if e and e.get("key") is not None and value is not None:
                found.add((e["key"], value))
        by_row.update(own)
        by_attribute.update(found)
        pairs.update((*a, *b) for a in own for b in found)
    return [(*p, k, by_row[p[:2]], by_attribute[p[2:]], k * n / (by_row[p[:2]] * by_attribute[p[2:]])) for p, k in pairs.items()]


def damaged(rows, sales):
    per, intact, sold = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        status, messages = parse_body(r["body"])
        for m in messages:
            intact[m.get("request.transactionId")].add(r["event_id"])
        if status != "ok":
            found = re.search(r'"request\.transactionId"\s*:\s*("(?:[^"\\]|\\.)*")', (r["body"] or b"").decode("utf-8", "replace"))
            per[json.loads(found[1]) if found else None].add(r["event_id"])
    for s in sales:
        sold[s["transaction_id"]].add(s["selection_id"])
    return [(t, len(events), *((None,) * 3 if t is None else (len(intact[t]), not intact[t], len(sold[t]))))
            for t, events in per.items()]


def profile(rows):
    """Values of every leaf of distinct events."""
    events = list({r["event_id"]: r for r in rows}.values())
    values, messages = defaultdict(list), Counter()

    def walk(value, path, own):
        if isinstance(value, (dict, list)):
            for k, v in value.items() if isinstance(value, dict) else [("[]", v) for v in value]:
                walk(v, f"{path}/{k}" if path else k, own)
        elif value is not None:
            own[path].append(value)

    for _, _, m in all_messages(events):
        own = defaultdict(list)
        walk(m, "", own)
        messages.update(own.keys())
        for path, found in own.items():
            values[path] += found
    out = []
    for path, kind in inferred_schema(events).items():
        found, numeric = values[path], kind in ("bigint", "double")
        texts = [json.dumps(v) if isinstance(v, bool) else str(v) for v in found]
        numbers = [float(v) for v in found] if numeric else []
        out.append((path, kind, messages[path], len(found), len(set(numbers if numeric else texts)), min(numbers, default=None),
                    max(numbers, default=None), max(map(len, texts), default=None) if kind == "string" else None))
    return out


def keys_in_use(rows):
    return {k for t, (r, m) in chosen(rows).items() for x in leg_rows(t, m)
            for k, _ in contributions(m, x["passengerId"], x["seg_idx"])}


REQUEST_FIELDS = ["accountCodes", "displayCurrency", "merchandisingPos", "salesCity"]
SERVICE_FIELDS = ["attributeGroup", "carrier", "commercialName", "concurrence", "displayPrice", "displayTotal",
                  "industryOrCarrier", "mustCheckAvailability", "price", "reasonForIssuance", "refundReissuable", "salePrice",
                  "subcode", "subcodeApplication", "taxes"]
TAX_FIELDS = ["code", "country", "displayPrice", "price", "salePrice"]


def passenger_leg_rows(rows, codes):
    """Whole rows: attributes beside seat counts, one per passenger type."""
    seats, out = availability(rows, codes), []
    for row, attributes_ in attributes(rows):
        key = row["transactionId"], row["passengerId"], row["seg_idx"], row["seg_seatMaps_idx"]
        if key in seats:
            segment = [row[f"seg_{f}"] for f in SEGMENT_FIELDS]
            out.append((*key, *(row[f] for f in REQUEST_FIELDS), row["ptcs"], *segment, *attributes_.values(), *seats[key].values()))
    return out


def offers(rows, codes, annotated):
    """Whole rows of the flat offer table, or of the priced offers if not ``annotated``."""
    messages, least, out = chosen(rows), {}, []
    for row in passenger_leg_rows(rows, codes):
        if row[:4] not in least or (row[8] is not None, row[8] or "") < (least[row[:4]][8] is not None, least[row[:4]][8] or ""):
            least[row[:4]] = row
    for key, row in least.items():
        for p in lst(messages[key[0]][1].get("response.pricings")):
            services, pid = lst((p or {}).get("optionalServices")), (p or {}).get("pricingId")
            first = (services[0] if services else None) or {}
            taxes = first.get("taxes")
            if taxes is not None:
                taxes = tuple(t.get("displayPrice") if annotated else tuple(t.get(f) for f in TAX_FIELDS) for t in taxes)
            offer = (pid[3:6] if isinstance(pid, str) else None, *(first.get(f) for f in SERVICE_FIELDS[:-1]), taxes)
            kept = [a for s in services for a in lst((s or {}).get("annotations"))
                    if str(a.get("name")).startswith(ROW_PREFIX) or a.get("name") in EXTRA_NAMES]
            if annotated and kept:
                out.append((*row, *offer, tuple(annotation_label(a["name"]) for a in kept),
                            tuple(v for a in kept for v in a.get("values") or [])))
            elif not annotated:
                out.append((*row, *offer))
    return out
