"""Random small inputs against plain-Python brute force: the summary's
pairing semantics and the first-failing-rule split."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions.parsing import NULL_TOKENS
from ledgerline.operators import quality, summary

USERS = ["ab12cde", "XY34zzz", "mn56opq"]
HOURS = [dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 11), dt.datetime(2024, 3, 1, 23), dt.datetime(2024, 3, 2, 0)]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

loyalty_rows = st.lists(
    st.tuples(
        st.sampled_from(HOURS + [dt.datetime(2024, 3, 1, 10, 30)]),
        st.sampled_from(USERS),
        st.sampled_from(["US", "CA"]),
        st.one_of(st.none(), st.integers(0, 500)),
    ),
    max_size=12,
)
purchase_rows = st.lists(
    st.tuples(
        st.sampled_from(HOURS),
        st.integers(0, 3599),
        st.sampled_from(USERS),
        st.decimals(min_value=Decimal("0.00"), max_value=Decimal("50.00"), places=2),
        st.sampled_from(["t1", "t2", "t3"]),
    ),
    max_size=12,
)


def _brute_summary(loyalty, purchases):
    groups = {}
    for date, user, country, points in loyalty:
        matched = [p for p in purchases if p[1] == user and p[0].replace(minute=0, second=0) == date]
        g = groups.setdefault((date, user, country), {"points": [], "revenue": Decimal("0"), "n": 0})
        for p in matched or [None]:
            g["points"].append(points)
            if p is not None:
                g["revenue"] += p[2]
                g["n"] += 1
    out = {}
    for key, g in groups.items():
        known = [x for x in g["points"] if x is not None]
        avg = (g["revenue"] / g["n"]).quantize(Decimal("0.01"), ROUND_HALF_UP) if g["n"] else Decimal("0.00")
        out[key] = [sum(known) if known else None, g["revenue"], g["n"], avg]
    for key in out:
        out[key].append(sum(v[1] for k, v in out.items() if k[1] == key[1] and k[0].date() == key[0].date()))
    return {k: tuple(v) for k, v in out.items()}


@SETTINGS
@given(loyalty=loyalty_rows, purchases=purchase_rows)
def test_summary_equals_brute_force_pairing(spark, loyalty, purchases):
    p_rows = [(h + dt.timedelta(seconds=s), u, r, t) for h, s, u, r, t in purchases]
    l_df = spark.createDataFrame(loyalty, "date timestamp_ntz, user_id string, country string, total_lp_earned bigint")
    p_df = spark.createDataFrame(p_rows, "date timestamp_ntz, user_id string, revenue decimal(10,2), transaction_id string")
    got = {
        (r.app_date, r.user_id, r.country): (
            r.user_total_lp_earned, r.user_total_revenue, r.user_total_purchases,
            r.user_avg_revenue_per_purchase, r.total_daily_revenue,
        )
        for r in summary.hourly_daily_summary(l_df, p_df).collect()
    }
    assert got == _brute_summary(loyalty, p_rows)


# Raw cell values, valid and odd (made up for the test).
DATES = ["2024-03-01 10:00:00", "2024-03-01T10:00:00.5", "2024-02-30 10:00:00", "01/03/2024 10:00", "NaT", "", None, "NA"]
USER_IDS = ["ab12cde", "AB12CDE", "ab12cde\n", "ab12cde ", "a123cde", "bad_1", "", None, "N/A"]
COUNTRIES = ["US", "CA", "us", " US", "MX", "NA", None]
POINTS = ["5", "0", "-1", "-0", "12.5", "1e3", "+40", "1,200", "abc", " 7 ", "None", None]
PRICES = ["PriceInUSD=4.99", "4.99", "PriceInUSD=0", "PriceInUSD=-1", "PriceInUSD=abc", "PriceInUSD=", "0.004", "1,000.00", "nan", None]
TX = ["t1", "t2", "T1", "", None]

NUMBER = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
DATE = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")
USER = re.compile(r"[A-Za-z]{2}[0-9]{2}[A-Za-z]{3}")


def _missing(v):
    return v is None or v in NULL_TOKENS


def _number(v):
    return Decimal(v.strip()) if v is not None and NUMBER.fullmatch(v) else None


def _date_ok(v):
    if v is None or not DATE.fullmatch(v):
        return False
    try:
        dt.datetime.strptime(v[:10] + " " + v[11:19], "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _user_ok(v):
    return v is not None and USER.fullmatch(v) is not None and v.isascii()


def _loyalty_reason(date, user, country, points):
    if any(_missing(v) for v in (date, user, country, points)):
        return "missing_value"
    if not _user_ok(user):
        return "invalid_user_id"
    if country not in ("US", "CA"):
        return "invalid_country"
    n = _number(points)
    if n is not None and n < 0:
        return "negative_points"
    if not _date_ok(date):
        return "invalid_date"
    return None


def _purchase_reason(date, user, revenue, tx):
    if any(_missing(v) for v in (date, user, revenue, tx)):
        return "missing_value"
    if not _date_ok(date):
        return "invalid_date"
    if not _user_ok(user):
        return "invalid_user_id"
    n = _number(revenue.replace("PriceInUSD=", ""))
    if n is None or not n > 0:
        return "invalid_revenue"
    return None


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(DATES), st.sampled_from(USER_IDS), st.sampled_from(COUNTRIES), st.sampled_from(POINTS)), max_size=15))
def test_loyalty_split_matches_rules(spark, rows):
    raw = spark.createDataFrame(
        [("b", "f", *r) for r in rows],
        "batch_id string, source_file string, date string, userId string, country string, total_lp_earned string",
    )
    got = sorted(repr((r.date, r.userId, r.country, r.total_lp_earned, r.reject_reason)) for r in quality.tag_loyalty(raw).collect())
    want = sorted(repr((*r, _loyalty_reason(*r))) for r in rows)
    assert got == want
    assert quality.clean_loyalty_rows(raw).count() + quality.loyalty_quarantine(raw).count() == len(rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(DATES), st.sampled_from(USER_IDS), st.sampled_from(PRICES), st.sampled_from(TX)), max_size=15))
def test_purchase_split_and_copies(spark, rows):
    raw = spark.createDataFrame(
        [("b", "f", *r) for r in rows],
        "batch_id string, source_file string, date string, userId string, revenue string, transaction_id string",
    )
    reasons = [_purchase_reason(*r) for r in rows]
    kept = {
        (r[0][:10] + " " + r[0][11:19], r[1], _number(r[2].replace("PriceInUSD=", "")), r[3])
        for r, reason in zip(rows, reasons)
        if reason is None
    }
    assert quality.purchase_quarantine(raw).count() == sum(r is not None for r in reasons)
    assert quality.clean_purchase_rows(raw).count() == len(kept)
