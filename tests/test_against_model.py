"""Every job compared with the plain-Python model on real tables.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from paytrust.plans import history as HP
from paytrust.plans import live as LP
from paytrust.plans import views as VP
from tests import model

UTC = timezone.utc
SCALES = ["sf0.01", "odd"]


def norm(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def mbag(items, cols):
    return Counter(tuple(norm(it[c]) for c in cols) for it in items)


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def kept(tables):
    return model.kept_history(tables)


@pytest.fixture(scope="module")
def live_rows(tables):
    return model.live_payments(tables)


@pytest.fixture(scope="module")
def live_verdicts(tables, live_rows):
    return model.verdicts(live_rows, model.stored_graph(tables))


def test_parse_history(spark, tables):
    _, parsed, rejected = model.history(tables)
    cols = ["source_file", "line_no", "payment_id", "from_id", "from_username", "from_picture",
            "to_id", "to_username", "to_picture", "created_time", "message", "amount"]
    assert bag(HP.parse_history(spark, tables), cols) == mbag(parsed, cols)
    assert bag(HP.rejected_lines(spark, tables)) == mbag(rejected, ["source_file", "line_no", "value"])


def test_parse_live(spark, tables):
    parsed, rejected, parties = model.live(tables)
    cols = ["feed_partition", "feed_offset", "ingest_time", "payment_id", "from_id", "from_username",
            "from_picture", "to_id", "to_username", "to_picture", "created_time", "message", "amount"]
    assert bag(LP.parse_live(spark, tables), cols) == mbag(parsed, cols)
    assert bag(LP.rejected_feed_records(spark, tables)) == mbag(rejected, ["feed_partition", "feed_offset", "value"])
    assert bag(LP.parse_parties(spark, tables)) == mbag(parties, ["feed_partition", "feed_offset", "from_id", "to_id"])


def test_verify_payments(spark, tables, live_verdicts):
    cols = ["payment_id", "from_id", "to_id", "hops", "verified"]
    assert bag(LP.verify_payments(spark, tables), cols) == mbag(live_verdicts, cols)


def test_partial_walks(spark, tables, live_rows):
    edges = model.stored_graph(tables)
    one = model.verdicts(live_rows, edges, 1)
    two = model.verdicts(live_rows, edges, 2)
    three = model.verdicts(live_rows, edges, 3)
    assert bag(LP.direct_connection(spark, tables)) == Counter((r["payment_id"], r["verified"]) for r in one)
    assert bag(LP.mutual_friend(spark, tables)) == mbag(two, ["payment_id", "hops", "verified"])
    assert bag(LP.three_hop_connection(spark, tables)) == mbag(
        [r for r in three if r["hops"] == 3], ["payment_id", "from_id", "to_id"])


def test_friend_flags_and_overlap(spark, tables, live_rows):
    adj = model.adjacency(model.stored_graph(tables))
    expected = Counter((p["payment_id"], p["from_id"] in adj, p["to_id"] in adj) for p in live_rows)
    assert bag(LP.both_have_friends(spark, tables)) == expected
    pairs = {(p["from_id"], p["to_id"]) for p in live_rows}
    overlap = Counter((u, v, len(adj.get(u, set()) & adj.get(v, set()))) for u, v in pairs)
    assert bag(LP.neighbour_overlap(spark, tables)) == overlap


def test_review_queue_and_routing(spark, tables, live_verdicts):
    cols = ["payment_id", "from_id", "from_username", "to_id", "to_username", "created_time", "message", "amount"]
    assert bag(LP.unverified_payments(spark, tables), cols) == mbag(
        [r for r in live_verdicts if not r["verified"]], cols)
    parsed, _, _ = model.live(tables)
    verdict = {r["payment_id"]: r["verified"] for r in live_verdicts}
    routed = Counter((r["feed_partition"], r["feed_offset"], "True" if verdict[r["payment_id"]] else "False",
                      r["value"]) for r in parsed)
    assert bag(LP.route_by_verdict(spark, tables), ["feed_partition", "feed_offset", "topic", "value"]) == routed


def _second_counts(verdicts, col):
    counts = defaultdict(lambda: [0, 0])
    for r in verdicts:
        b = model.floor_second(r[col])
        counts[b][0] += 1
        counts[b][1] += int(r["verified"])
    return counts


def test_per_second_and_series(spark, tables, live_verdicts):
    counts = _second_counts(live_verdicts, "created_time")
    assert bag(LP.per_second_counts(spark, tables)) == Counter((b, t, v) for b, (t, v) in counts.items())
    arrival = _second_counts(live_verdicts, "ingest_time")
    assert bag(LP.throughput_ingest_time(spark, tables)) == Counter((b, t, v) for b, (t, v) in arrival.items())
    as_of = max(r["created_time"] for r in live_verdicts)
    last = model.floor_second(as_of)
    series = []
    for i in range(21):
        b = last - timedelta(seconds=20 - i)
        t, v = counts.get(b, (0, 0))
        series.append((i + 1, b, int(b.timestamp() * 1000), t, v))
    assert sorted(bag(LP.throughput_series(spark, tables)).elements()) == series


def test_unverified_windows(spark, tables, live_verdicts):
    as_of = max(r["created_time"] for r in live_verdicts)
    counts = model.window_counts([r for r in live_verdicts if not r["verified"]], as_of)
    assert bag(LP.unverified_by_sender(spark, tables)) == Counter(counts["sender"].items())
    assert bag(LP.unverified_by_receiver(spark, tables)) == Counter(counts["receiver"].items())
    assert sorted(bag(LP.top_unverified_senders(spark, tables)).elements()) == model.top(counts["sender"])
    assert sorted(bag(LP.top_unverified_receivers(spark, tables)).elements()) == model.top(counts["receiver"])


def test_history_flags_and_graph(spark, tables, kept):
    flagged = model.flag_repeats(kept)
    cols = ["payment_id", "from_id", "to_id", "created_time", "verified"]
    assert bag(HP.flag_history(spark, tables), cols) == mbag(flagged, cols)
    edges = model.undirected((p["from_id"], p["to_id"]) for p in kept)
    assert bag(HP.build_edges(spark, tables)) == Counter(edges)
    users = model.build_users(kept)
    assert bag(HP.build_users(spark, tables)) == Counter(users.items())
    stored_users = {r["user_id"] for r in model.rows(tables, "user_store")}
    assert bag(HP.new_users(spark, tables)) == Counter((u, n) for u, n in users.items() if u not in stored_users)
    stored_rows = {(r["id1"], r["id2"]) for r in model.rows(tables, "friend_store")}
    assert bag(HP.new_edges(spark, tables)) == Counter(e for e in edges if e not in stored_rows)


def test_stored_graph_and_neighbours(spark, tables):
    edges = model.stored_graph(tables)
    assert bag(HP.stored_graph(spark, tables)) == Counter(edges)
    adj = model.adjacency(edges)
    assert bag(HP.neighbours(spark, tables)) == Counter((u, tuple(sorted(fs)), len(fs)) for u, fs in adj.items())


LEDGER = ["payment_id", "from_id", "from_username", "to_id", "to_username", "created_time", "message", "amount",
          "verified"]


def _insert_rows(tables, kept):
    stored_ids = {r["payment_id"] for r in model.rows(tables, "ledger_store")}
    flagged = model.flag_repeats(kept, model.stored_graph(tables))
    return [r for r in flagged if r["payment_id"] not in stored_ids]


def test_ledger_insert_ignore(spark, tables, kept):
    assert bag(HP.ledger_insert_ignore(spark, tables), LEDGER) == mbag(_insert_rows(tables, kept), LEDGER)


def test_load_summary(spark, tables, kept):
    lines, parsed, _ = model.history(tables)
    flagged = model.flag_repeats(kept)
    expected = (len(lines), len(parsed), len(kept), sum(r["verified"] for r in flagged))
    assert list(bag(HP.load_summary(spark, tables)).elements()) == [expected]


def test_history_then_live(spark, tables, kept, live_rows):
    edges = model.stored_graph(tables) | model.undirected((p["from_id"], p["to_id"]) for p in kept)
    cols = ["payment_id", "from_id", "to_id", "hops", "verified"]
    assert bag(HP.history_then_live(spark, tables), cols) == mbag(model.verdicts(live_rows, edges), cols)


def _statements(ledger, limit):
    by_user = defaultdict(list)
    for r in ledger:
        for u in {r["from_id"], r["to_id"]}:
            by_user[u].append(r)
    out = []
    for u, items in by_user.items():
        items.sort(key=lambda r: (r["created_time"], r["payment_id"]), reverse=True)
        for i, r in enumerate(items[:limit] if limit else items):
            out.append((u, i + 1, r["payment_id"], model.as_utc(r["created_time"]), r["from_username"],
                        r["to_username"], r["message"], r["amount"],
                        "Verified" if r["verified"] else "Not verified"))
    return Counter(out)


def test_statements(spark, tables):
    ledger = model.rows(tables, "ledger_store")
    assert bag(VP.recent_payments(spark, tables)) == _statements(ledger, 20)
    assert bag(VP.payment_history(spark, tables)) == _statements(ledger, None)
    roles = Counter()
    for r in ledger:
        for u in {r["from_id"], r["to_id"]}:
            role = "self" if r["from_id"] == r["to_id"] else ("sent" if u == r["from_id"] else "received")
            roles[(u, r["payment_id"], role, model.as_utc(r["created_time"]))] += 1
    assert bag(VP.user_payments(spark, tables)) == roles


def _named(tables):
    names = model.stored_names(tables)
    out = defaultdict(list)
    for s, d in model.stored_graph(tables):
        if d in names:
            out[s].append((d, names[d]))
    for v in out.values():
        v.sort()
    return out


def test_friend_views(spark, tables):
    named = _named(tables)
    assert bag(VP.named_friends(spark, tables)) == Counter(
        (u, f, n) for u, fs in named.items() for f, n in fs)
    first = {u: fs[:7] for u, fs in named.items()}
    assert bag(VP.first_friends(spark, tables)) == Counter(
        (u, i + 1, f, n) for u, fs in first.items() for i, (f, n) in enumerate(fs))

    def joined(fs):
        return ", ".join(n for _, n in fs if n is not None)

    page = Counter((u, i + 1, f, n, joined(first.get(f, [])))
                   for u, fs in first.items() for i, (f, n) in enumerate(fs))
    assert bag(VP.connections_page(spark, tables)) == page
    full = Counter((u, i + 1, f, n, joined(named.get(f, [])))
                   for u, fs in named.items() for i, (f, n) in enumerate(fs))
    assert bag(VP.connections_full(spark, tables)) == full


def _requests(tables, pages):
    seen = {}
    for r in model.rows(tables, "lookup_requests"):
        if r["page"] in pages:
            seen[r["request_id"]] = r
    return list(seen.values())


def test_display_names(spark, tables):
    names = model.stored_names(tables)
    expected = Counter()
    for r in _requests(tables, {"transactions", "connections"}):
        uid = model.user_ref(r["user_ref"])
        name = names.get(uid) if uid is not None else None
        expected[(r["request_id"], uid, name if name is not None else "user")] += 1
    assert bag(VP.user_display_name(spark, tables)) == expected


def test_transactions_pages(spark, tables):
    names = model.stored_names(tables)
    statements = defaultdict(list)
    for row in _statements(model.rows(tables, "ledger_store"), 20):
        statements[row[0]].append(row)
    expected = Counter()
    for r in _requests(tables, {"transactions"}):
        uid = model.user_ref(r["user_ref"])
        if uid is None:
            continue
        shown = names.get(uid) if names.get(uid) is not None else "user"
        for row in statements.get(uid, []):
            expected[(r["request_id"], uid, shown) + row[1:]] += 1
    assert bag(VP.transactions_pages(spark, tables)) == expected


def test_connections_pages(spark, tables):
    names = model.stored_names(tables)
    named = _named(tables)
    first = {u: fs[:7] for u, fs in named.items()}
    expected = Counter()
    for r in _requests(tables, {"connections"}):
        uid = model.user_ref(r["user_ref"])
        if uid is None:
            continue
        shown = names.get(uid) if names.get(uid) is not None else "user"
        for i, (f, n) in enumerate(first.get(uid, [])):
            fof = ", ".join(m for _, m in first.get(f, []) if m is not None)
            expected[(r["request_id"], uid, shown, i + 1, f, n, fof)] += 1
    assert bag(VP.connections_pages(spark, tables)) == expected


def test_statistics_and_fraud_pages(spark, tables, live_verdicts):
    counts = _second_counts(live_verdicts, "created_time")
    expected = Counter()
    for r in _requests(tables, {"statistics"}):
        as_of = model.as_utc(r["requested_at"])
        last = model.floor_second(as_of)
        for i in range(21):
            b = last - timedelta(seconds=20 - i)
            t, v = counts.get(b, (0, 0))
            expected[(r["request_id"], b, int(b.timestamp() * 1000), t, v)] += 1
    assert bag(VP.statistics_pages(spark, tables)) == expected
    unverified = [r for r in live_verdicts if not r["verified"]]
    fraud = Counter()
    for r in _requests(tables, {"potential_fraud"}):
        counts = model.window_counts(unverified, model.as_utc(r["requested_at"]))
        for role in ("sender", "receiver"):
            for rank, uid, n in model.top(counts[role]):
                fraud[(r["request_id"], role, rank, uid, n)] += 1
    assert bag(VP.fraud_pages(spark, tables)) == fraud


def test_verdict_mix_per_day(spark, tables, live_verdicts):
    days = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in live_verdicts:
        d = days[r["created_time"].date()]
        d[0] += 1
        if r["hops"] in (1, 2, 3):
            d[r["hops"]] += 1
        else:
            d[4] += 1
    assert bag(LP.verdict_mix_per_day(spark, tables)) == Counter((day, *v) for day, v in days.items())


def test_history_quarantine_summary(spark, tables):
    _, _, rejected = model.history(tables)
    expected = Counter()
    for r in rejected:
        expected[(r["source_file"].split("/")[0], model.reject_reason(r["value"]))] += 1
    got = Counter({(r["folder"], r["reason"]): r["lines"] for r in HP.history_quarantine_summary(spark, tables).collect()})
    assert got == expected
