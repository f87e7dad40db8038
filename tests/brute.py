"""A slow, independent model of the flattening rules in plain Python.

It reads the capture table with pyarrow and parses bodies with ``json``; it
shares no code with the Spark jobs, so agreement between the two is evidence
that both follow the rules. Only for small tables.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

STATUS = ("SEAT_AVAILABLE", "SEAT_OCCUPIED")
ROW_PREFIX = "__rule_ptable_row"
EXTRA_NAMES = ("BE 7Day", "rfisc")
KEYS = ("fareFamily", "tripType", "channel.type", "loyaltyTier", "segmentLoadFactor", "upsellEligible")
SEGMENT_FIELDS = ["arrivalTime", "bookingCode", "cabin", "departureTime", "destinationAirport",
                  "fareBasisCode", "flight", "originAirport", "ticketDesignator"]
LEG_FIELDS = ["aircraftEquipmentId", "cabin", "departureTime", "destinationAirport", "exitAvailableSeatCount",
              "flight", "originAirport", "regularAvailableSeatCount"]


class Num(str):
    """A JSON number kept as written."""


def load_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_body(body):
    """('missing'|'corrupt'|'ok', messages)."""
    if body is None or len(body) == 0:
        return "missing", []
    try:
        text = body.decode("utf-8")
        value = json.loads(text, parse_float=Num, parse_int=Num)
    except (UnicodeDecodeError, ValueError):
        return "corrupt", []
    if isinstance(value, dict):
        return "ok", [value]
    if isinstance(value, list) and all(isinstance(v, dict) for v in value):
        return "ok", value
    return "corrupt", []


def all_messages(rows):
    out = []
    for r in rows:
        status, msgs = parse_body(r["body"])
        for pos, m in enumerate(msgs):
            out.append((r, pos, m))
    return out


def chosen(rows):
    """transactionId -> (row, message) from the bytewise smallest body, then event id, then position."""
    best = {}
    for r, pos, m in all_messages(rows):
        t = m.get("request.transactionId")
        if t is None or not isinstance(t, str):
            continue
        key = (bytes(r["body"]), r["event_id"], pos)
        if t not in best or key < best[t][0]:
            best[t] = (key, r, m)
    return {t: (r, m) for t, (k, r, m) in best.items()}


def lst(v):
    return v if isinstance(v, list) else []


def unique_passengers(m):
    seen, out = set(), []
    for p in lst(m.get("request.criteria.passengers")):
        if not isinstance(p, dict) or p.get("id") is None:
            continue
        if p["id"] in seen:
            continue
        seen.add(p["id"])
        out.append(p)
    return out


def leg_rows(t, m):
    """Leg rows as dicts, one per passenger type."""
    acc = lst(m.get("request.criteria.accountCodes"))
    base = {
        "transactionId": t,
        "accountCodes": acc[0] if acc else None,
        "displayCurrency": m.get("request.criteria.displayCurrency"),
        "merchandisingPos": m.get("request.criteria.merchandisingPos"),
        "salesCity": m.get("request.criteria.salesCity"),
    }
    out = []
    for p in unique_passengers(m):
        for ptc in lst(p.get("ptcs")):
            for si, seg in enumerate(lst(m.get("request.criteria.segments"))):
                for li, leg in enumerate(lst((seg or {}).get("seatMaps"))):
                    row = dict(base, passengerId=p["id"], ptcs=ptc, ptc_count=len(lst(p.get("ptcs"))),
                               seg_idx=si, seg_seatMaps_idx=li)
                    for f in SEGMENT_FIELDS:
                        row[f"seg_{f}"] = (seg or {}).get(f)
                    for f in LEG_FIELDS:
                        v = (leg or {}).get(f)
                        row[f"seg_seatMaps_{f}"] = int(v) if f.endswith("Count") and v is not None else v
                    out.append(row)
    return out


def in_scope(ref, pid, seg_idx, match="any"):
    ref = ref or {}
    j, pax, trip = ref.get("isJourney"), ref.get("paxReference"), ref.get("tripSegmentReference")
    trip_ok = isinstance(trip, str) and re.fullmatch(r"[0-9]+", trip) is not None and int(trip) == seg_idx
    if match == "any":
        return j is not None or pax == pid or trip_ok
    if j is True:
        return True
    if pax is None and trip is None:
        return False
    return (pax is None or pax == pid) and (trip is None or trip_ok)


def contributions(m, pid, seg_idx, match="any"):
    out = []
    for e in lst(m.get("request.criteria.optionalServiceMatches")):
        if not isinstance(e, dict) or e.get("key") is None:
            continue
        num, s = e.get("value.numberValue"), e.get("value.stringValue")
        value = str(num) if num is not None else s
        for ref in lst(e.get("references")):
            if in_scope(ref, pid, seg_idx, match):
                out.append((e["key"], value))
    return out


def attribute_values(rows, match="any"):
    out = []
    for t, (r, m) in chosen(rows).items():
        for row in leg_rows(t, m):
            contribs = contributions(m, row["passengerId"], row["seg_idx"], match)
            keys = []
            for k, _ in contribs:
                if k not in keys:
                    keys.append(k)
            for k in keys:
                out.append((t, row["passengerId"], row["ptcs"], row["seg_idx"], row["seg_seatMaps_idx"], k,
                            tuple(v for kk, v in contribs if kk == k and v is not None)))
    return out


def attributes(rows, match="any"):
    out = []
    for t, (r, m) in chosen(rows).items():
        for row in leg_rows(t, m):
            contribs = contributions(m, row["passengerId"], row["seg_idx"], match)
            if not contribs:
                continue
            cols = {f"osm_{k.replace('.', '_')}": tuple(v for kk, v in contribs if kk == k and v is not None)
                    for k in KEYS}
            out.append((row, cols))
    return out


def counted_features(m, codes, seg=None, leg=None):
    """(code, available) for status features of priced seats of known codes."""
    out = []
    for si, s in enumerate(lst(m.get("response.segments"))):
        if seg is not None and si != seg:
            continue
        for li, sm in enumerate(lst((s or {}).get("seatMaps"))):
            if leg is not None and li != leg:
                continue
            for row in lst((sm or {}).get("seatRows")):
                for seat in lst((row or {}).get("seats")):
                    refs = lst((seat or {}).get("pricingReferences"))
                    pid = refs[0].get("pricingId") if refs and isinstance(refs[0], dict) else None
                    code = pid[3:6] if isinstance(pid, str) else None
                    for f in lst((seat or {}).get("features")):
                        d = (f or {}).get("description")
                        if d in STATUS and code in codes:
                            out.append((code, d == "SEAT_AVAILABLE"))
    return out


def availability(rows, codes, scope="message", per_ptc=True):
    out = {}
    for t, (r, m) in chosen(rows).items():
        whole = counted_features(m, codes)
        for row in leg_rows(t, m):
            key = (t, row["passengerId"], row["seg_idx"], row["seg_seatMaps_idx"])
            feats = whole if scope == "message" else counted_features(m, codes, row["seg_idx"], row["seg_seatMaps_idx"])
            if not feats:
                continue
            mult = row["ptc_count"] if per_ptc else 1
            counts = {}
            for c in codes:
                counts[f"{c}_count"] = mult * sum(1 for x in feats if x[0] == c)
                counts[f"{c}_available"] = mult * sum(1 for x in feats if x[0] == c and x[1])
            out[key] = counts
    return out


def annotation_label(name):
    return name[18:21] if name[14:17] == "row" else name


def flat_offers(rows, codes):
    """Flat offer rows as (row key, ptcs, seat type, price, tables, values)."""
    out = []
    avail = availability(rows, codes)
    for t, (r, m) in chosen(rows).items():
        seen = set()
        for row in leg_rows(t, m):
            key = (t, row["passengerId"], row["seg_idx"], row["seg_seatMaps_idx"])
            if key in seen or key not in avail:
                continue
            if not contributions(m, row["passengerId"], row["seg_idx"]):
                continue
            seen.add(key)
            pax = [p for p in unique_passengers(m) if p["id"] == row["passengerId"]][0]
            ptcs = sorted(lst(pax.get("ptcs")), key=lambda x: (x is not None, x))[0]
            for p in lst(m.get("response.pricings")):
                p = p or {}
                services = lst(p.get("optionalServices"))
                kept = [a for s in services for a in lst((s or {}).get("annotations"))
                        if isinstance(a, dict) and isinstance(a.get("name"), str)
                        and (a["name"].startswith(ROW_PREFIX) or a["name"] in EXTRA_NAMES)]
                if not kept:
                    continue
                pid = p.get("pricingId")
                first = services[0] if services and isinstance(services[0], dict) else {}
                out.append((key, ptcs, pid[3:6] if isinstance(pid, str) else None, first.get("price"),
                            tuple(annotation_label(a["name"]) for a in kept),
                            tuple(v for a in kept for v in (a.get("values") or []))))
    return out


def dedupe_report(rows):
    per = {}
    for r, pos, m in all_messages(rows):
        t = m.get("request.transactionId")
        if t is None:
            continue
        d = per.setdefault(t, {"events": set(), "bodies": set(), "times": [], "best": None})
        d["events"].add(r["event_id"])
        d["bodies"].add(bytes(r["body"]))
        d["times"].append(r["enqueued_at"])
        key = (bytes(r["body"]), r["event_id"])
        if d["best"] is None or key < d["best"]:
            d["best"] = key
    return {t: (d["best"][1], len(d["events"]), len(d["bodies"]), min(d["times"]), max(d["times"]))
            for t, d in per.items()}


def ingest_status(rows):
    out = {}
    for r in rows:
        status, msgs = parse_body(r["body"])
        tid = msgs[0].get("request.transactionId") if msgs else None
        out[r["event_id"]] = (status, len(msgs), tid)
    return out


# Reports over chosen messages.

PRICE_RE = re.compile(r"^[0-9]+(\.[0-9]{0,2})?$")


def valid_price(t):
    return isinstance(t, str) and PRICE_RE.match(t) is not None


def dec(t):
    from decimal import Decimal
    return Decimal(t) if valid_price(t) else None


def services_of(m):
    for oi, p in enumerate(lst(m.get("response.pricings"))):
        p = p if isinstance(p, dict) else {}
        for si, s in enumerate(lst(p.get("optionalServices"))):
            yield oi, p, si, (s if isinstance(s, dict) else {})


def seats_of(m, seg=None):
    for si, s in enumerate(lst(m.get("response.segments"))):
        if seg is not None and si != seg:
            continue
        for sm in lst((s or {}).get("seatMaps")):
            for row in lst((sm or {}).get("seatRows")):
                for seat in lst((row or {}).get("seats")):
                    yield row or {}, seat or {}


def features_of(seat):
    return [(f or {}).get("description") for f in lst(seat.get("features"))]


def annotation_pairs(rows):
    out = []
    for t, (r, m) in chosen(rows).items():
        for oi, p, si, s in services_of(m):
            for ai, a in enumerate(lst(s.get("annotations"))):
                name = (a or {}).get("name")
                if not isinstance(name, str) or not (name.startswith(ROW_PREFIX) or name in EXTRA_NAMES):
                    continue
                values = a.get("values")
                from_row = name[14:17] == "row"
                rn = None
                if from_row and isinstance(values, list) and len(values) == 1 and isinstance(values[0], str) \
                        and re.fullmatch(r"[0-9]+", values[0]) and int(values[0]) < 2 ** 63:
                    rn = int(values[0])
                out.append((t, oi, si, ai, annotation_label(name), tuple(values) if values is not None else None, rn))
    return out


def equipment(rows):
    out = []
    for t, (r, m) in chosen(rows).items():
        services = [s for _, _, _, s in services_of(m)]
        for si, seg in enumerate(lst(m.get("request.criteria.segments"))):
            for li, leg in enumerate(lst((seg or {}).get("seatMaps"))):
                src, entry = None, None
                for s in services:
                    hits = [e for e in lst(s.get("segments")) if isinstance(e, dict)
                            and e.get("segmentRef") == str(si) and e.get("legRef") == str(li)]
                    if hits:
                        src, entry = s, hits[0]
                        break
                if src is None:
                    continue
                sl = [x for x in lst(src.get("slices")) if isinstance(x, dict) and x.get("sliceRef") == str(si)]
                sl = sl[0] if sl else {}
                def num(v):
                    return int(v) if v is not None else None
                out.append((t, si, li, num(entry.get("distance")), num(entry.get("duration")), entry.get("aircraft"),
                            entry.get("aircraftFamily"), num(sl.get("distance")), num(sl.get("duration"))))
    return out


def missing_seat_maps(rows):
    out = []
    for t, (r, m) in chosen(rows).items():
        for p in unique_passengers(m):
            for ptc in lst(p.get("ptcs")):
                for si, seg in enumerate(lst(m.get("request.criteria.segments"))):
                    seg = seg or {}
                    if seg.get("seatMaps") is None:
                        out.append((t, p["id"], ptc, si, seg.get("flight"), seg.get("originAirport"),
                                    seg.get("destinationAirport")))
    return out


def missing_pricing(rows):
    out = set()
    for t, (r, m) in chosen(rows).items():
        n = sum(1 for _, seat in seats_of(m) if not lst(seat.get("pricingReferences"))
                for d in features_of(seat) if d in STATUS)
        if n == 0:
            continue
        for row in leg_rows(t, m):
            out.add((t, row["passengerId"], row["seg_idx"], row["seg_seatMaps_idx"], n))
    return sorted(out)


def first_pricing_id(seat):
    refs = lst(seat.get("pricingReferences"))
    return refs[0].get("pricingId") if refs and isinstance(refs[0], dict) else None


def seat_types_present(rows, known):
    per = {}
    for t, (r, m) in chosen(rows).items():
        for _, seat in seats_of(m):
            pid = first_pricing_id(seat)
            if pid is None or not any(d in STATUS for d in features_of(seat)):
                continue
            code = pid[3:6]
            if code == "":
                continue
            d = per.setdefault(code, [0, set()])
            d[0] += 1
            d[1].add(t)
    return sorted((c, n, len(ts), c in known) for c, (n, ts) in per.items())


def offers_by_city(rows):
    per = {}
    ch = chosen(rows)
    for t, (r, m) in ch.items():
        d = per.setdefault(m.get("request.criteria.salesCity"), [0, 0, 0, 0, 0])
        segs = lst(m.get("request.criteria.segments"))
        d[0] += 1
        d[1] += len(lst(m.get("request.criteria.passengers")))
        d[2] += len(segs)
        d[3] += sum(len(lst((s or {}).get("seatMaps"))) for s in segs)
        d[4] += len(lst(m.get("response.pricings")))
    total = len(ch)
    return sorted(((c, *v, v[0] / total) for c, v in per.items()), key=str)


def fanout(rows):
    out = []
    for t, (r, m) in chosen(rows).items():
        out.append((t, len(r["body"]), len(lst(m.get("request.criteria.passengers"))),
                    len(lst(m.get("request.criteria.segments"))), len(lst(m.get("response.pricings"))),
                    len(leg_rows(t, m)), sum(1 for _ in seats_of(m)),
                    sum(len(lst(s.get("annotations"))) for _, _, _, s in services_of(m))))
    return sorted(out)


def consistency(rows):
    out = []
    for t, (r, m) in chosen(rows).items():
        req, resp = lst(m.get("request.criteria.segments")), lst(m.get("response.segments"))
        legs_req = [len(lst((s or {}).get("seatMaps"))) for s in req]
        legs_resp = [len(lst((s or {}).get("seatMaps"))) for s in resp]
        if len(req) != len(resp) or any(a != b for a, b in zip(legs_req, legs_resp)):
            out.append((t, len(req), len(resp), sum(legs_req), sum(legs_resp)))
    return sorted(out)


def price_text(rows):
    per = {}
    for t, (r, m) in chosen(rows).items():
        cur = m.get("request.criteria.displayCurrency")
        for _, _, _, s in services_of(m):
            for f in ("price", "displayPrice", "displayTotal", "salePrice"):
                v = s.get(f)
                d = per.setdefault((f, cur), [0, 0, 0, 0])
                if v is None:
                    d[3] += 1
                else:
                    d[0] += 1
                    if v == "":
                        d[1] += 1
                    elif not re.fullmatch(r"[0-9]+([.][0-9]{1,2})?", v):
                        d[2] += 1
    return sorted(((f, c, *v) for (f, c), v in per.items()), key=str)


def offer_prices(rows):
    per = {}
    for t, (r, m) in chosen(rows).items():
        cur = m.get("request.criteria.displayCurrency")
        cur = cur.strip().upper() if isinstance(cur, str) else None
        for p in lst(m.get("response.pricings")):
            p = p or {}
            pid, services = p.get("pricingId"), lst(p.get("optionalServices"))
            if not isinstance(pid, str) or len(pid) < 6 or not services:
                continue
            price = dec((services[0] or {}).get("price"))
            per.setdefault((pid[3:6], cur), []).append(price)
    out = []
    for (code, cur), prices in per.items():
        valid = [x for x in prices if x is not None]
        out.append((code, cur, len(prices), len(valid), min(valid) if valid else None, max(valid) if valid else None,
                    round(float(sum(valid) / len(valid)), 4) if valid else None))
    return sorted(out, key=str)


def taxes(rows):
    from decimal import Decimal
    per = {}
    for t, (r, m) in chosen(rows).items():
        for p in lst(m.get("response.pricings")):
            services = lst((p or {}).get("optionalServices"))
            first = services[0] if services and isinstance(services[0], dict) else {}
            for tax in lst(first.get("taxes")):
                tax = tax or {}
                d = per.setdefault((tax.get("country"), tax.get("code")), [0, None, 0])
                d[0] += 1
                v = dec(tax.get("displayPrice"))
                if v is None:
                    d[2] += 1
                else:
                    d[1] = (d[1] or Decimal(0)) + v
    return sorted(((c, k, *v) for (c, k), v in per.items()), key=str)


def catalog_usage(rows):
    per = {}
    for t, (r, m) in chosen(rows).items():
        for oi, p, si, s in services_of(m):
            pid = p.get("pricingId")
            if not isinstance(pid, str) or len(pid) < 6:
                continue
            for a in lst(s.get("annotations")):
                name = (a or {}).get("name")
                if not isinstance(name, str) or not name.startswith(ROW_PREFIX):
                    continue
                d = per.setdefault((name[18:21], pid[3:6]), [set(), set(), set(), 0])
                d[0].add((t, oi, si))
                d[1].add(t)
                values = a.get("values")
                if isinstance(values, list) and len(values) == 1 and isinstance(values[0], str) \
                        and re.fullmatch(r"[0-9]+", values[0]):
                    d[2].add(int(values[0]))
                else:
                    d[3] += 1
    return sorted((lab, c, len(v[0]), len(v[1]), len(v[2]), v[3]) for (lab, c), v in per.items())


def kvp_catalog(rows):
    per, null_entries = {}, 0
    for t, (r, m) in chosen(rows).items():
        for e in lst(m.get("request.criteria.optionalServiceMatches")):
            e = e or {}
            if e.get("key") is None:
                null_entries += 1
                continue
            d = per.setdefault(e["key"], [set(), 0, 0, 0, 0, set()])
            num, s = e.get("value.numberValue"), e.get("value.stringValue")
            d[0].add(t)
            d[1] += 1
            d[2] += len(lst(e.get("references")))
            d[3] += num is not None
            d[4] += num is None and s is not None
            if num is not None or s is not None:
                d[5].add(str(num) if num is not None else s)
    return sorted((k, len(v[0]), v[1], v[2], v[3], v[4], len(v[5]), null_entries) for k, v in per.items())


def flight_snapshot(rows):
    per = {}
    for t, (r, m) in chosen(rows).items():
        seen = set()
        resp = lst(m.get("response.segments"))
        for i, seg in enumerate(lst(m.get("request.criteria.segments"))):
            seg = seg or {}
            dep = seg.get("departureTime")
            key = (seg.get("flight"), dep[:10] if isinstance(dep, str) else None, seg.get("originAirport"),
                   seg.get("destinationAirport"))
            if None in key or key in seen:
                continue
            seen.add(key)
            status = avail = 0
            if i < len(resp):
                for _, seat in seats_of(m, seg=i):
                    feats = features_of(seat)
                    status += any(d in STATUS for d in feats)
                    avail += "SEAT_AVAILABLE" in feats
            d = per.setdefault(key, [0, None])
            d[0] += 1
            rank = (r["enqueued_at"], t)
            if d[1] is None or rank > d[1][0]:
                d[1] = (rank, status, avail, r["enqueued_at"])
    return sorted((*k, v[0], v[1][1], v[1][2], v[1][3]) for k, v in per.items())


def exit_rows(rows):
    out = []
    for t, (r, m) in chosen(rows).items():
        resp = lst(m.get("response.segments"))
        for si, seg in enumerate(lst(m.get("request.criteria.segments"))):
            for li, leg in enumerate(lst((seg or {}).get("seatMaps"))):
                maps = lst((resp[si] or {}).get("seatMaps")) if si < len(resp) else []
                own = maps[li] if li < len(maps) else None
                counted = None
                if own is not None:
                    counted = 0
                    for row in lst(own.get("seatRows")):
                        row = row or {}
                        if "EXIT_ROW" in [(f or {}).get("description") for f in lst(row.get("features"))]:
                            counted += sum(1 for seat in lst(row.get("seats")) if "SEAT_AVAILABLE" in features_of(seat or {}))
                reported = (leg or {}).get("exitAvailableSeatCount")
                reported = int(reported) if reported is not None else None
                agrees = None if reported is None or counted is None else reported == counted
                out.append((t, si, li, reported, counted, agrees))
    return sorted(out, key=str)


def passenger_mix(rows):
    per = {}
    for t, (r, m) in chosen(rows).items():
        seen = set()
        for p in lst(m.get("request.criteria.passengers")):
            if not isinstance(p, dict):
                continue
            pid = p.get("id")
            if pid is not None:
                if pid in seen:
                    continue
                seen.add(pid)
            ptcs = lst(p.get("ptcs")) or [None]
            for ptc in ptcs:
                d = per.setdefault((m.get("request.criteria.merchandisingPos"), ptc), [0, set()])
                d[0] += 1
                d[1].add(t)
    return sorted(((k[0], k[1], v[0], len(v[1])) for k, v in per.items()), key=str)


def passenger_repeats(rows):
    out = []
    for t, (r, m) in chosen(rows).items():
        pax = [p for p in lst(m.get("request.criteria.passengers")) if isinstance(p, dict)]
        ids = [p.get("id") for p in pax if p.get("id") is not None]
        for pid in sorted(set(ids)):
            entries = [p for p in pax if p.get("id") == pid]
            if len(entries) > 1:
                same = all(e.get("ptcs") == entries[0].get("ptcs") for e in entries)
                out.append((t, pid, len(entries), same))
    return sorted(out)


def leaf_kinds(value, path, out):
    """Collects kinds per leaf path: boolean, integer, fraction, string or empty container."""
    if isinstance(value, dict):
        if not value:
            out.setdefault(path, set()).add("empty")
        for k, v in value.items():
            leaf_kinds(v, f"{path}/{k}" if path else k, out)
    elif isinstance(value, list):
        if not value:
            out.setdefault(path, set()).add("empty")
        for v in value:
            leaf_kinds(v, f"{path}/[]", out)
    elif value is None:
        out.setdefault(path, set())
    elif isinstance(value, bool):
        out.setdefault(path, set()).add("boolean")
    elif isinstance(value, Num):
        out.setdefault(path, set()).add("fraction" if any(c in value for c in ".eE") else "integer")
    else:
        out.setdefault(path, set()).add("string")


def inferred_schema(rows):
    kinds = {}
    for r in rows:
        status, msgs = parse_body(r["body"])
        for m in msgs:
            leaf_kinds(m, "", kinds)
    containers = set()
    for p in kinds:
        parts = p.split("/")
        containers.update("/".join(parts[:i]) for i in range(1, len(parts)))
    out = {}
    for path, ks in kinds.items():
        ks = ks - {"empty"} or ks
        if path in containers and not ks - {"empty"}:
            continue
        if ks == {"boolean"}:
            out[path] = "boolean"
        elif ks == {"integer"}:
            out[path] = "bigint"
        elif ks and ks <= {"integer", "fraction"}:
            out[path] = "double"
        else:
            out[path] = "string"
    return out


def resend_report(rows):
    per = {}
    seen_events = set()
    for r in rows:
        if r["event_id"] in seen_events:
            continue
        seen_events.add(r["event_id"])
        status, msgs = parse_body(r["body"])
        for m in msgs:
            t = m.get("request.transactionId")
            if t is None:
                continue
            d = per.setdefault(t, {"bodies": set(), "req": set(), "seg": set(), "pri": set()})
            d["bodies"].add(bytes(r["body"]))

            def canon(v):
                def strip(x):
                    if isinstance(x, dict):
                        return {k: strip(y) for k, y in x.items() if y is not None}
                    if isinstance(x, list):
                        return [strip(y) for y in x]
                    if isinstance(x, Num):
                        return {"#n": str(x)}
                    return x
                return json.dumps(strip(v), sort_keys=True)
            d["req"].add(canon({k: v for k, v in m.items() if k.startswith("request.")}))
            d["seg"].add(canon(m.get("response.segments")))
            d["pri"].add(canon(m.get("response.pricings")))
    return sorted((t, len(d["bodies"]), len(d["req"]) == 1, len(d["seg"]) == 1, len(d["pri"]) == 1)
                  for t, d in per.items() if len(d["bodies"]) >= 2)


def load_sales(path):
    seen = {}
    for s in pq.read_table(path).to_pylist():
        seen.setdefault(s["selection_id"], s)
    return list(seen.values())


def offer_match(rows, sales):
    ch = chosen(rows)
    out = []
    for s in sales:
        m = ch.get(s["transaction_id"], (None, None))[1]
        entry = None
        if m is not None:
            hits = [p for p in lst(m.get("response.pricings")) if isinstance(p, dict) and p.get("pricingId") == s["pricing_id"]]
            entry = hits[0] if hits else None
        price = None
        if entry is not None:
            services = lst(entry.get("optionalServices"))
            price = (services[0] or {}).get("price") if services else None
        letter = s["seat_letter"].strip().upper() if s["seat_letter"] is not None else None
        found = False
        if m is not None:
            resp = lst(m.get("response.segments"))
            if s["seg_idx"] is not None and 0 <= s["seg_idx"] < len(resp):
                for sm in lst((resp[s["seg_idx"]] or {}).get("seatMaps")):
                    for row in lst((sm or {}).get("seatRows")):
                        row = row or {}
                        if row.get("id") == s["seat_row"] and any((x or {}).get("seatId") == letter
                                                                   for x in lst(row.get("seats"))):
                            found = True
        paid, offered = s["paid_amount"], dec(price)
        match = None if paid is None or offered is None else paid == offered
        out.append((s["selection_id"], s["transaction_id"], m is not None and entry is not None, price, found, match))
    return sorted(out, key=str)


def conversion(rows, sales, codes):
    ch = chosen(rows)
    offered = {c: set() for c in codes}
    for t, (r, m) in ch.items():
        for p in lst(m.get("response.pricings")):
            pid = (p or {}).get("pricingId")
            if isinstance(pid, str) and pid[3:6] in offered:
                offered[pid[3:6]].add(t)
    bought, sold = {c: set() for c in codes}, {c: set() for c in codes}
    for s in sales:
        c = s["pricing_id"][3:6]
        if c in bought:
            bought[c].add(s["transaction_id"])
            if s["transaction_id"] in ch:
                sold[c].add(s["selection_id"])
    out = []
    for c in codes:
        o, b = len(offered[c]), len(offered[c] & bought[c])
        out.append((c, o, b, (b / o) if o else None, len(sold[c])))
    return sorted(out)


KNOWN_KEYS = {"request.transactionId", "request.criteria.accountCodes", "request.criteria.displayCurrency",
              "request.criteria.merchandisingPos", "request.criteria.salesCity", "request.criteria.passengers",
              "request.criteria.segments", "request.criteria.optionalServiceMatches", "response.segments",
              "response.pricings"}


def capture_date(path):
    m = re.search(r"([0-9]{4})/([0-9]{2})/([0-9]{2})/", path)
    import datetime as dt
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None


def schema_drift(rows):
    per, missing = {}, {}
    seen = set()
    for r in rows:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        status, msgs = parse_body(r["body"])
        day = capture_date(r["capture_path"])
        for m in msgs:
            keys = set(m)
            if KNOWN_KEYS - keys:
                missing[day] = missing.get(day, 0) + 1
            for k in keys - KNOWN_KEYS:
                per[(day, k)] = per.get((day, k), 0) + 1
    return sorted((d, k, n, missing.get(d, 0)) for (d, k), n in per.items())


def price_changes(rows):
    per = {}
    seen = set()
    for r in rows:
        status, msgs = parse_body(r["body"])
        for pos, m in enumerate(msgs):
            if (r["event_id"], pos) in seen:
                continue
            seen.add((r["event_id"], pos))
            t = m.get("request.transactionId")
            if t is None:
                continue
            per.setdefault(t, []).append(((r["enqueued_at"], r["event_id"], pos), bytes(r["body"]), m))
    out = []
    for t, items in per.items():
        if len({b for _, b, _ in items}) < 2:
            continue
        items.sort(key=lambda x: x[0])
        first, last = items[0][2], items[-1][2]

        def prices(m):
            got = {}
            for p in lst(m.get("response.pricings")):
                p = p or {}
                pid = p.get("pricingId")
                if pid is None or pid in got:
                    continue
                services = lst(p.get("optionalServices"))
                got[pid] = (services[0] or {}).get("price") if services else None
            return got
        a, b = prices(first), prices(last)
        for pid in a:
            if pid in b:
                out.append((t, pid, a[pid], b[pid], a[pid] != b[pid]))
    return sorted(out, key=str)


def leaf_type(kinds):
    if kinds == {"boolean"}:
        return "boolean"
    if kinds == {"integer"}:
        return "bigint"
    if kinds and kinds <= {"integer", "fraction"}:
        return "double"
    return "string"


def schema_history(rows):
    per_day = {}
    seen = set()
    for r in rows:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        status, msgs = parse_body(r["body"])
        day = capture_date(r["capture_path"])
        for m in msgs:
            leaf_kinds(m, "", per_day.setdefault(day, {}))
    final = inferred_schema(rows)
    out = []
    for path, typ in final.items():
        running, first, current, changes = set(), None, None, 0
        for day in sorted(per_day):
            ks = per_day[day].get(path)
            if not ks:
                continue
            running |= ks
            merged = leaf_type(running - {"empty"}) if running - {"empty"} else "string"
            if first is None:
                first, current = day, merged
            elif merged != current:
                changes += 1
                current = merged
        out.append((path, typ, first, changes))
    return sorted(out)
