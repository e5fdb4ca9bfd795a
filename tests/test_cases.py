"""Hand-built edge cases: tiny inputs whose expected results are worked out by hand.

All rows are made up for the tests (documentation-range addresses, invented
pages and referers).
"""

import datetime as dt


from logloom.operators import ingest, lifecycle, likes, profiles, sessions, traffic

D = dt.date(2024, 1, 20)
MIDNIGHT = 1705708800

RANGES = [
    (16777216, 33554431, "AA", "Alpha"),
    (167772160, 184549375, "BB", "Beta, Republic of"),
    (3221225472, 3238002687, "CC", "Gamma"),
]

LINES = [
    '192.0.2.1 - - [20/Jan/2024:00:00:00 +0400] "GET /id1 HTTP/1.1" 200 10 "-" "UA"',
    '10.0.0.0 - - [20/Jan/2024:00:00:01 +0400] "POST /signup HTTP/1.1" 200 10 " " "UA"',
    '11.0.0.1 - - [20/Jan/2024:00:00:02 +0400] "GET /a HTTP/1.1" 200 10 "-" "UA"',
    '0.0.0.1 - - [20/Jan/2024:00:00:03 +0400] "GET /a HTTP/1.1" 200 10 "-" "UA"',
    '192.0.2.1 - - [20/Jan/2024:00:00:04 +0400] "GET /a HTTP/1.1" 404 0 "-" "UA"',
    '192.0.2.1 - - [20/Jan/2024:00:00:05 +0400] "GET /a HTTP/1.1" 206 10 "-" "UA"',
    '192.0.2.1 - - [20/Jan/2024:00:00:06 +0400] "GET /a HTTP/1.1" 200 - "-" "UA"',
    '192.0.2.1 - sam [20/Jan/2024:00:00:07 +0400] "GET /a HTTP/1.1" 200 10 "-" "UA"',
    '192.0.2.1 - - [20/Jan/2024:00:00:08 +0400] "GET /a HTTP/1.1" 200 10 "" "UA"',
    '192.0.2.1 - - [31/Feb/2024:00:00:09 +0400] "GET /a HTTP/1.1" 200 10 "-" "UA"',
    '::1 - - [20/Jan/2024:00:00:10 +0400] "GET /a HTTP/1.1" 200 10 "-" "UA"',
    '300.1.2.3 - - [20/Jan/2024:00:00:11 +0000] "GET /a HTTP/1.1" 200 10 "-" "UA"',
    '192.0.2.9:8080 - - [20/Jan/2024:00:00:12 +0000] "GET /a HTTP/1.1" 200 10 "-" "UA"',
    '192.0.2.1 - - [20/Jan/2024:00:00:13 +0000] "GET /a HTTP/1.1" 200 10 "-" "UA" trailing',
    '',
]


def raw_df(spark, lines, day=D):
    return spark.createDataFrame([(day, v) for v in lines], "day date, value string")


def ranges_df(spark):
    return spark.createDataFrame(RANGES, "ip_from bigint, ip_to bigint, country_code string, country string")


def test_ingest_hits_and_geolocation(spark):
    hits = ingest.hits(raw_df(spark, LINES), ranges_df(spark)).collect()
    got = sorted((r.ip, r.ts - MIDNIGHT, r.page, r.referer, r.country) for r in hits)
    assert got == sorted([
        ("192.0.2.1", 0, "/id1", "-", "Gamma"),
        ("10.0.0.0", 1, "/signup", "-", "Beta, Republic of"),
        ("11.0.0.1", 2, "/a", "-", "Beta, Republic of"),
        ("0.0.0.1", 3, "/a", "-", "Alpha"),
    ])


def test_rejected_reasons_and_parsed_partition_every_line(spark):
    raw = raw_df(spark, LINES)
    rej = {r.line: r.reason for r in ingest.rejected_lines(raw).collect()}
    assert rej[LINES[6]] == "malformed"      # '-' as size
    assert rej[LINES[7]] == "malformed"      # named user
    assert rej[LINES[8]] == "malformed"      # empty referer
    assert rej[LINES[9]] == "bad_time"       # 31 February, must not fail under ANSI mode
    assert rej[LINES[10]] == "bad_ip"        # IPv6
    assert rej[LINES[11]] == "bad_ip"        # octet over 255
    assert rej[LINES[12]] == "bad_ip"        # ip:port
    assert rej[LINES[13]] == "malformed"     # trailing text
    assert rej[""] == "malformed"
    parsed = ingest.parse_requests(raw).count()
    assert parsed + len(rej) == len(LINES)
    statuses = sorted(r.status for r in ingest.parse_requests(raw).collect())
    assert statuses == [200, 200, 200, 200, 206, 404]


def test_cached_lines_hold_only_what_is_stored(spark):
    raw = raw_df(spark, LINES)
    lines = ingest.lines_to_store(raw)
    assert {"method", "bytes", "user_agent"}.isdisjoint(lines.columns)
    assert lines.where("reason is null and value is not null").count() == 0
    assert sorted(ingest.hits_from_classified(lines, ranges_df(spark)).collect()) == sorted(ingest.hits(raw, ranges_df(spark)).collect())
    assert sorted(ingest.rejected_from_classified(lines).collect()) == sorted(ingest.rejected_lines(raw).collect())


def test_successful_ips_is_looser(spark):
    ips = sorted(r.ip for r in ingest.successful_ips(raw_df(spark, LINES)).collect())
    assert ips == sorted(["192.0.2.1", "10.0.0.0", "11.0.0.1", "0.0.0.1", "192.0.2.1", "::1",
                          "300.1.2.3", "192.0.2.9:8080", "192.0.2.1"])


ONE_DAY_HITS = [
    ("A", 0, "/id1", "r1", "Alpha"),
    ("A", 1800, "/id1", "r2", "Alpha"),
    ("A", 3601, "/id2?like=1", "r3", "Alpha"),
    ("B", 100, "/id10", "r1", "Alpha"),
    ("B", 100, "/id2", "r2", "Alpha"),
    ("B", 160, "/signup", "-", "Alpha"),
    ("C", 86399, "/signup?x=1", "-", "Gamma"),
]


def one_day_hits(spark):
    return spark.createDataFrame(
        [(D, ip, MIDNIGHT + s, p, r, c) for ip, s, p, r, c in ONE_DAY_HITS],
        "day date, ip string, ts bigint, page string, referer string, country string")


def test_sessions_gap_rule_and_entry_referer(spark):
    s = sessions.sessions(one_day_hits(spark)).collect()
    got = sorted((r.ip, r.n_hits, r.end_ts - r.start_ts, r.entry_referer) for r in s)
    assert got == [("A", 1, 0, "r3"), ("A", 2, 1800, "r1"), ("B", 3, 60, "r2"), ("C", 1, 0, "-")]


def test_base_metrics(spark):
    hits = one_day_hits(spark)
    row = traffic.base_metrics(hits, sessions.sessions(hits)).collect()[0]
    assert (row.total_hits, row.total_users) == (7, 3)
    assert (row.average_session_length, row.average_session_time, row.bounce_rate) == (1.75, 465.0, 0.5)
    assert dict(row.users_by_country) == {"Alpha": 2, "Gamma": 1}


def test_top_pages_ties_by_page(spark):
    row = traffic.top_pages(one_day_hits(spark)).collect()[0]
    assert row.top_10_pages == ["/id1", "/id10", "/id2", "/id2?like=1", "/signup", "/signup?x=1"]


def test_user_days(spark):
    ud = lifecycle.user_days(one_day_hits(spark)).collect()
    assert sorted((r.ip, r.first_referer, r.signed_up) for r in ud) == [
        ("A", "r1", False), ("B", "r2", True), ("C", "-", False)]


def test_profile_hours_and_ranking(spark):
    v = profiles.visits(one_day_hits(spark))
    hours = {(r.day, r.profile_id): (r.hits, r.users) for r in profiles.profile_hours(v).collect()}
    h, u = hours[(D, "id2")]
    assert h[0] == 1 and h[1] == 1 and sum(h) == 2 and u[1] == 1
    no_likes = {r.profile_id for r in profiles.profile_hours(profiles.visits(one_day_hits(spark), False)).collect()
                if r.hits[1] > 0}
    assert "id2" not in no_likes
    ranked = {r.ip: r.profiles for r in profiles.ranked_profiles(v, "day", "ip").collect()}
    assert ranked == {"A": ["id1", "id2"], "B": ["id10", "id2"]}


LIFECYCLE_ROWS = [
    ("u1", 0, "facebook", True), ("u2", 13, "other", False), ("u3", 13, "other", False),
    ("u3", 0, "other", False), ("u4", 14, "other", False), ("u4", 0, "facebook", True),
    ("u5", 2, "facebook", False), ("u5", 0, "other", True), ("u6", 1, "facebook", True),
    ("u6", 0, "other", True), ("u7", 3, "facebook", False), ("u7", 0, "other", True),
    ("u8", 15, "facebook", False), ("u8", 2, "other", False), ("u9", 14, "other", False),
    ("u10", 16, "other", False), ("u10", 0, "facebook", False), ("u11", 0, "Facebook", True),
]


def lifecycle_rows(spark):
    ud = spark.createDataFrame(
        [(D - dt.timedelta(days=b), ip, r, s) for ip, b, r, s in LIFECYCLE_ROWS],
        "day date, ip string, first_referer string, signed_up boolean")
    spine = spark.createDataFrame([(D,)], "day date")
    return ud, spine


def test_new_and_lost(spark):
    ud, spine = lifecycle_rows(spark)
    rows = lifecycle.new_and_lost(ud, spine).collect()
    assert sorted(r.ip for r in rows if r.status == "new") == ["u1", "u10", "u11", "u4"]
    assert sorted(r.ip for r in rows if r.status == "lost") == ["u2"]


def test_conversion_cohort(spark):
    ud, spine = lifecycle_rows(spark)
    members = {r.ip: r.converted for r in lifecycle.cohort_members(ud, spine).collect()}
    assert members == {"u1": True, "u5": True, "u6": False, "u8": False, "u10": False}
    m = lifecycle.lifecycle_metrics(ud, spine).collect()[0]
    assert m.facebook_signup_conversion_3 == 0.4
    sliding = {r.ip for r in lifecycle.cohort_members(ud, spine, sliding_lookback=True).collect()}
    assert "u8" not in sliding


def test_sliding_lookback_moves_with_each_day(spark):
    """A visitor of D-15 and D-2 was not new on D-2; one of D-2 alone was."""
    rows = [(D - dt.timedelta(days=b), ip, "https://www.facebook.com/", False) for b, ip in [(15, "back"), (2, "back"), (2, "fresh")]]
    ud = spark.createDataFrame(rows, "day date, ip string, first_referer string, signed_up boolean")
    spine = spark.createDataFrame([(D,)], "day date")
    assert {r.ip for r in lifecycle.cohort_members(ud, spine).collect()} == {"back", "fresh"}
    assert {r.ip for r in lifecycle.cohort_members(ud, spine, sliding_lookback=True).collect()} == {"fresh"}


def test_transitions_of_one_busy_address(spark):
    """One address sends a, a, b in each of 100 seconds: a-a and a-b each time, b-a between seconds."""
    rows = [(D, "192.0.2.1", MIDNIGHT + s, page, "-", "X") for s in range(100) for page in ("/b", "/a", "/a")]
    hits = spark.createDataFrame(rows, "day date, ip string, ts bigint, page string, referer string, country string")
    found = sessions.transitions(hits).groupBy("from_page", "to_page").sum("n").collect()
    assert {(a, b): n for a, b, n in found} == {("/a", "/a"): 100, ("/a", "/b"): 100, ("/b", "/a"): 99}


LIKE_ROWS = [
    (0, "A", "/id1?like=1"), (0, "A", "/id1?like=1"), (1, "B", "/id1?like=1"), (2, "A", "/id1?like=1"),
    (3, "C", "/id1?like=1"), (0, "B", "/id2?like=1"), (0, "A", "/id2?like=1"), (1, "C", "/id2?like=1&x=1"),
    (2, "D", "/id2?like=1"), (4, "A", "/id3?like=1"), (5, "B", "/id3?like=1"),
]


def test_profile_hours_shuffle_visits_once(spark):
    visits = spark.createDataFrame([], "day date, profile_id string, hour int, ip string")
    plan = profiles.profile_hours(visits.union(spark.range(9).selectExpr("date'2024-01-20'", "'id1'", "1", "string(id)")))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange ") == 1


def test_like_streak_and_last_likers(spark):
    hits = spark.createDataFrame(
        [(D - dt.timedelta(days=b), ip, MIDNIGHT - b * 86400 + 10, p, "-", "X") for b, ip, p in LIKE_ROWS],
        "day date, ip string, ts bigint, page string, referer string, country string")
    spine = spark.createDataFrame([(D,)], "day date")
    row = likes.like_streaks(hits, spine).collect()[0]
    assert (row.streak_pages, row.streak_profiles) == (1, 2)
    assert likes.like_streaks(hits, spine, 0).collect()[0].streak_pages == 0
    got = {r.profile_id: r.ips for r in likes.last_likers(hits, spine).collect()}
    assert got == {"id1": ["A", "B", "A"], "id2": ["A", "B", "C"], "id3": ["A"]}
