"""Segments, churn, narratives and load costs on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import customers as cust
from tallyhouse.operators.governance import mart_load_performance

AS_OF = dt.date(2025, 12, 31)
FACT = "customer_id string, order_id string, order_date date, line_revenue decimal(18,2)"
SCORES = "customer_id string, churn_risk_score double"


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        ("a", "1", day("2025-12-31"), D(100)), ("a", "2", day("2025-12-30"), D(25)), ("a", "2", day("2025-12-30"), D(25)),
        ("b", "3", day("2025-12-31"), None),
        ("c", "4", day("2025-12-01"), D(150)),
        ("d", "5", day("2025-06-01"), D(10)), ("d", "6", day("2025-05-01"), D(10)), ("d", "7", day("2025-04-01"), D(10)),
        ("e", "8", day("2024-12-31"), D(5)), ("e", "9", day("2026-01-01"), D(999)), ("e", "10", None, D(999)),
        ("f", "11", day("2025-11-30"), D(20)), ("f", "12", day("2025-11-01"), D(20)),
        (None, "13", day("2025-12-31"), D(999)),
    ], FACT)


def test_segments_with_ties(fact):
    # Six customers: the best bucket has two. a and b tie in recency, a and f as well as b, c and e in frequency, a and c in revenue.
    got = cust.mart_customer_segments(fact, F.lit(AS_OF))
    assert sorted(map(tuple, got.collect())) == [
        ("a", 0, 2, D(150), 5, 5, 5, "champion"), ("b", 0, 1, D(0), 5, 3, 1, "loyal"), ("c", 30, 1, D(150), 4, 2, 5, "new"),
        ("d", 213, 3, D(30), 2, 5, 3, "at_risk"), ("e", 365, 1, D(5), 1, 1, 2, "lost"), ("f", 31, 2, D(40), 3, 4, 4, "loyal"),
    ]
    shares = cust.segment_distribution(got, F.lit(AS_OF))
    assert sorted(map(tuple, shares.collect())) == [
        (AS_OF, "at_risk", 1, 1 / 6), (AS_OF, "champion", 1, 1 / 6), (AS_OF, "lost", 1, 1 / 6), (AS_OF, "loyal", 2, 2 / 6), (AS_OF, "new", 1, 1 / 6),
    ]
    nobody = cust.mart_customer_segments(fact.limit(0), F.lit(AS_OF))
    assert nobody.collect() == [] == cust.segment_distribution(nobody, F.lit(AS_OF)).collect()


def test_first_matching_segment(spark):
    scores = [(5, 5, 3, "loyal"), (4, 2, 5, "new"), (2, 3, 1, "at_risk"), (1, 3, 1, "at_risk"), (1, 2, 5, "lost"), (3, 2, 5, "regular"), (2, 1, 1, "regular")]
    df = spark.createDataFrame(scores, "r int, f int, m int, want string")
    assert df.where(cust.rfm_segment(F.col("r"), F.col("f"), F.col("m")) != F.col("want")).collect() == []


def test_churn_labels_look_ninety_days_ahead(spark):
    start = day("2025-10-02")  # 90 days before
    fact = spark.createDataFrame([
        ("back", "1", start, D(1)), ("back", "2", AS_OF, D(1)), ("gone", "3", start, D(2)), ("late", "4", start, D(3)),
        ("late", "5", day("2026-01-01"), D(3)), ("new", "6", day("2025-10-03"), D(4)),
    ], FACT)
    got = cust.churn_training_set(fact, F.lit(AS_OF)).collect()
    assert {r.customer_id: r.churned for r in got} == {"back": 0.0, "gone": 1.0, "late": 1.0}
    assert {r.customer_id: r.rfm_monetary_score for r in got} == {"late": 5, "gone": 4, "back": 3}


def test_churn_scores_are_those_of_a_plain_logistic_regression(spark):
    random = np.random.default_rng(5)
    bought = [(f"c{i:02}", f"{i}-{j}", day("2025-10-02") - dt.timedelta(int(random.integers(300))), D(int(random.integers(1, 99))))
              for i in range(60) for j in range(int(random.integers(1, 6)))]
    bought += [(f"c{i:02}", f"{i}-x", day("2025-12-01"), D(7)) for i in range(60) if random.random() < 0.5]
    fact = spark.createDataFrame(bought, FACT)
    training = cust.churn_training_set(fact, F.lit(AS_OF)).toPandas()
    x, y = np.column_stack((np.ones(len(training)), training[cust.FEATURES])), training["churned"].to_numpy()
    weights = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    got = cust.churn_scores(fact, F.lit(AS_OF)).toPandas()
    assert len(got) == 60
    want = 1 / (1 + np.exp(-np.column_stack((np.ones(60), got[cust.FEATURES])) @ weights))
    assert np.abs(got["churn_risk_score"] - want).max() < 0.001


def test_scorecard_and_watchlist_with_ties_and_nulls(spark):
    scores = spark.createDataFrame([("z", 0.9), ("a", 0.9), ("m", 0.95), ("n", 0.7), ("x", None)], SCORES)
    assert list(map(tuple, cust.churn_scorecard(scores).collect())) == [(5, 3, 0.6)]
    assert list(map(tuple, cust.churn_scorecard(scores.limit(0)).collect())) == [(0, 0, 0.0)]
    assert sorted(map(tuple, cust.highest_churn_risk(scores, 2).collect())) == [(1, "m", 0.95), (2, "a", 0.9)]
    assert [r.customer_id for r in cust.highest_churn_risk(scores).orderBy("rank").collect()] == ["m", "a", "z", "n", "x"]


def test_narratives(spark):
    segments = spark.createDataFrame([("a", "loyal"), ("b", "lost")], "customer_id string, rfm_segment string")
    retention = spark.createDataFrame([("a", D("12.50"))], "customer_id string, lifetime_value decimal(18,2)")
    tiers = spark.createDataFrame([("a", " Gold "), ("c", "silver")], "customer_id string, customer_tier string")
    a, b = sorted(cust.customer_narratives(segments, retention, tiers).collect())
    assert a.prompt.endswith("summarise this customer: Segment: loyal, LTV: $12.50, Loyalty tier: gold")
    assert tuple(b)[:4] == ("b", "lost", None, "unknown")
    assert b.ai_generated_summary == "This lost customer has a lifetime value of $0.00. Their loyalty tier is unknown."
    # A generator's answer replaces the template, an empty one doesn't.
    told = sorted(cust.customer_narratives(segments, retention, tiers, lambda prompts: ["Buys often." if "loyal," in p else "" for p in prompts]).collect())
    assert [r.ai_generated_summary for r in told] == ["Buys often.", b.ai_generated_summary]


def test_load_costs_and_latency(spark):
    tib, noon = 2**40, dt.datetime(2025, 3, 1, 12)
    hour = dt.timedelta(hours=1)
    step = ("r1", "delta", noon, noon + hour, noon - hour, 4 * tib, 100, 20.0)
    log = spark.createDataFrame([
        step, step, ("r1", "full", noon + hour, None, None, 4 * tib, 100, 20.0),
        ("r3", "delta", noon + hour, None, noon, 8 * tib, 5, 0.0), ("r2", "full", noon + hour, noon + hour, noon, 16 * tib, None, None),
    ], "run_id string, load_type string, started_at timestamp, completed_at timestamp, arrived_at timestamp, "
       "bytes_processed long, rows_processed long, duration_seconds double")
    assert sorted(map(tuple, mart_load_performance(log).collect())) == [
        ("r1", noon, 8 * tib, 50.0, 50.0, 150.0, 5.0, 7200.0),
        ("r2", noon + hour, 16 * tib, 100.0, 150.0, 50.0, None, None),
        ("r3", noon + hour, 8 * tib, 50.0, 200.0, 0.0, None, None),
    ]
