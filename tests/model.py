"""A plain-Python model of the payment jobs, used as the brute-force answer
the Spark jobs are compared with.

It reads the same Parquet tables with pyarrow and computes every result row
by row with dicts, sets and explicit walks, so it shares no code with the
library.  It is only meant for small tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

UTC = timezone.utc
INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")
DIGITS_RE = re.compile(r"[0-9]+")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def as_utc(ts: datetime | None) -> datetime | None:
    if ts is None:
        return None
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


# --- parsing -------------------------------------------------------------

def json_int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if INT64_MIN <= x <= INT64_MAX else None
    if isinstance(x, float):
        return int(x) if x.is_integer() and INT64_MIN <= x <= INT64_MAX else None
    if isinstance(x, str) and DIGITS_RE.fullmatch(x):
        v = int(x)
        return v if v <= INT64_MAX else None
    return None


def text_of(x):
    if x is None or isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(x, separators=(",", ":"))


def parse_time(x):
    if not isinstance(x, str) or not TIME_RE.fullmatch(x):
        return None
    try:
        return datetime.strptime(x, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def parse_record(text: str | None):
    """(status, fields): status is 'ok', 'business' or 'bad'."""
    if text is None:
        return "bad", None
    try:
        doc = json.loads(text)
    except (ValueError, RecursionError):
        return "bad", None
    if not isinstance(doc, dict):
        return "bad", None
    actor = doc.get("actor")
    txs = doc.get("transactions")
    target = None
    if isinstance(txs, list) and txs and isinstance(txs[0], dict):
        target = txs[0].get("target")
    if not isinstance(actor, dict) or not isinstance(target, dict):
        return "bad", None
    pid = json_int(doc.get("payment_id"))
    fid = json_int(actor.get("id"))
    tid = json_int(target.get("id"))
    ct = parse_time(doc.get("created_time"))
    keys_ok = "message" in doc and all(
        k in party for party in (actor, target) for k in ("username", "picture", "is_business")
    )
    if pid is None or fid is None or tid is None or ct is None or not keys_ok:
        return "bad", None
    fields = {
        "payment_id": pid, "from_id": fid, "from_username": text_of(actor["username"]),
        "from_picture": text_of(actor["picture"]), "to_id": tid,
        "to_username": text_of(target["username"]), "to_picture": text_of(target["picture"]),
        "created_time": ct, "message": text_of(doc["message"]),
        "amount": 5 + (pid % 71) * 37 % 71,
    }
    if actor["is_business"] is True or target["is_business"] is True:
        return "business", fields
    return "ok", fields


def parties_of(text: str | None):
    """(from_id, to_id) when the record carries both ids and both flags, no business."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, dict):
        return None
    actor = doc.get("actor")
    txs = doc.get("transactions")
    target = txs[0].get("target") if isinstance(txs, list) and txs and isinstance(txs[0], dict) else None
    if not isinstance(actor, dict) or not isinstance(target, dict):
        return None
    fid, tid = json_int(actor.get("id")), json_int(target.get("id"))
    if fid is None or tid is None or "is_business" not in actor or "is_business" not in target:
        return None
    if actor["is_business"] is True or target["is_business"] is True:
        return None
    return fid, tid


def clean(message):
    if message is None:
        return None
    return "".join(ch for ch in message if ord(ch) <= 0x7F)[:250]


def decode(value: bytes):
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def history(tables_dir: str):
    """(lines, parsed rows, rejected lines) of the 2016 history."""
    lines = [r for r in rows(tables_dir, "payment_log") if r["source_file"].startswith("2016")]
    parsed, rejected = [], []
    for r in lines:
        status, f = parse_record(r["value"])
        if status == "bad":
            rejected.append(r)
        elif status == "ok":
            f = dict(f, source_file=r["source_file"], line_no=r["line_no"], message=clean(f["message"]))
            parsed.append(f)
    return lines, parsed, rejected


def live(tables_dir: str):
    """(parsed records, rejected records, party rows) of the live topic."""
    parsed, rejected, parties = [], [], []
    for r in rows(tables_dir, "live_feed"):
        text = decode(r["value"])
        status, f = parse_record(text)
        if status == "bad":
            rejected.append(r)
        elif status == "ok":
            parsed.append(dict(f, feed_partition=r["feed_partition"], feed_offset=r["feed_offset"],
                               ingest_time=as_utc(r["ingest_time"]), value=r["value"]))
        p = parties_of(text)
        if p is not None:
            parties.append({"feed_partition": r["feed_partition"], "feed_offset": r["feed_offset"],
                            "from_id": p[0], "to_id": p[1]})
    return parsed, rejected, parties


def first_by(items, key, order):
    best = {}
    for it in items:
        k = key(it)
        if k not in best or order(it) < order(best[k]):
            best[k] = it
    return list(best.values())


def kept_history(tables_dir: str):
    _, parsed, _ = history(tables_dir)
    return first_by(parsed, lambda r: r["payment_id"], lambda r: (r["created_time"], r["source_file"], r["line_no"]))


def live_payments(tables_dir: str):
    parsed, _, _ = live(tables_dir)
    return first_by(parsed, lambda r: r["payment_id"],
                    lambda r: (r["ingest_time"], r["feed_partition"], r["feed_offset"]))


# --- graph ---------------------------------------------------------------

def undirected(pairs):
    out = set()
    for a, b in pairs:
        out.add((a, b))
        out.add((b, a))
    return out


def stored_graph(tables_dir: str):
    return undirected((r["id1"], r["id2"]) for r in rows(tables_dir, "friend_store"))


def adjacency(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    return adj


def hops(adj, u, v, max_hops=3):
    """Shortest walk length from u to v of 1..max_hops edges, by brute force."""
    frontier = {u}
    for step in range(1, max_hops + 1):
        frontier = set().union(*(adj.get(x, set()) for x in frontier)) if frontier else set()
        if v in frontier:
            return step
    return None


def verdicts(payments, edges, max_hops=3):
    adj = adjacency(edges)
    out = []
    for p in payments:
        h = hops(adj, p["from_id"], p["to_id"], max_hops)
        out.append(dict(p, hops=h, verified=h is not None))
    return out


def flag_repeats(payments, stored_edges=frozenset()):
    by_pair = defaultdict(list)
    for p in payments:
        by_pair[(min(p["from_id"], p["to_id"]), max(p["from_id"], p["to_id"]))].append(p)
    out = []
    for items in by_pair.values():
        first = min((p["created_time"], p["payment_id"]) for p in items)
        for p in items:
            repeat = (p["created_time"], p["payment_id"]) > first
            out.append(dict(p, verified=repeat or (p["from_id"], p["to_id"]) in stored_edges))
    return out


def build_users(kept):
    first = {}
    for p in kept:
        for side, uid, name in ((0, p["from_id"], p["from_username"]), (1, p["to_id"], p["to_username"])):
            key = (p["created_time"], p["payment_id"], side)
            if uid not in first or key < first[uid][0]:
                first[uid] = (key, name)
    return {uid: v[1] for uid, v in first.items()}


def stored_names(tables_dir: str):
    names = {}
    for r in rows(tables_dir, "user_store"):
        uid, name = r["user_id"], r["full_name"]
        if uid not in names:
            names[uid] = name
        elif name is not None and (names[uid] is None or name.encode() < names[uid].encode()):
            names[uid] = name
    return names


def user_ref(ref):
    if ref is None:
        return None
    t = ref.strip(" \t")
    if re.fullmatch(r"[0-9]{1,19}", t) and int(t) <= INT64_MAX:
        return int(t)
    return None


def floor_second(ts: datetime) -> datetime:
    return ts.replace(microsecond=0)


def floor_minute(ts: datetime) -> datetime:
    return ts.replace(second=0, microsecond=0)


def window_counts(unverified, as_of, minutes=6):
    lo = floor_minute(as_of) - timedelta(minutes=minutes - 1)
    counts = {"sender": defaultdict(int), "receiver": defaultdict(int)}
    for p in unverified:
        if lo <= p["created_time"] <= as_of:
            counts["sender"][p["from_id"]] += 1
            counts["receiver"][p["to_id"]] += 1
    return counts


def top(counts: dict, k=20):
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, uid, n) for i, (uid, n) in enumerate(ranked)]


def reject_reason(text):
    """First failed rule of a record that is not a payment, else None."""
    try:
        doc = json.loads(text) if text is not None else None
    except (ValueError, RecursionError):
        return "not_json"
    if text is None:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    txs = doc.get("transactions")
    target = txs[0].get("target") if isinstance(txs, list) and txs and isinstance(txs[0], dict) else None
    if target is None:
        return "no_payee"
    if json_int(doc.get("payment_id")) is None:
        return "bad_payment_id"
    actor = doc.get("actor")
    fid = json_int(actor.get("id")) if isinstance(actor, dict) else None
    tid = json_int(target.get("id")) if isinstance(target, dict) else None
    if fid is None or tid is None:
        return "bad_user_id"
    if parse_time(doc.get("created_time")) is None:
        return "bad_time"
    status, _ = parse_record(text)
    return "missing_key" if status == "bad" else None
