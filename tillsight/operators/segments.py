"""Behavioural segments from RFM scores, and the fixed advice for each segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Segment rules, first match wins: (segment, r_min, r_max, f_min, f_max, m_min, m_max).
SEGMENT_RULES = (
    ("Champions", 4, 5, 4, 5, 4, 5),
    ("Loyal Customers", 3, 5, 3, 5, 3, 5),
    ("New Customers", 4, 5, 1, 2, 1, 5),
    ("Potential Loyalists", 3, 5, 2, 5, 2, 5),
    ("Promising", 3, 5, 1, 2, 1, 2),
    ("Need Attention", 2, 2, 3, 5, 3, 5),
    ("Cannot Lose Them", 1, 2, 4, 5, 4, 5),
    ("At Risk", 1, 2, 2, 5, 2, 5),
    ("Hibernating", 2, 5, 1, 2, 1, 2),
)
# Segment of customers no rule matches.
FALLBACK_SEGMENT = "Lost"
SEGMENTS = tuple(rule[0] for rule in SEGMENT_RULES) + (FALLBACK_SEGMENT,)

# Lapsed valuable customers, whose revenue is reported as at risk.
AT_RISK_SEGMENTS = ("At Risk", "Cannot Lose Them")
# Segments of a default targeting export.
DEFAULT_EXPORT_SEGMENTS = ("Champions", "At Risk", "Cannot Lose Them")

# Fixed advice per segment: (segment, segment it drifts to if neglected, days to act).
DRIFT = (
    ("Champions", "Loyal Customers", 90),
    ("Loyal Customers", "Need Attention", 60),
    ("New Customers", "Promising", 30),
    ("Potential Loyalists", "Promising", 45),
    ("Promising", "Hibernating", 60),
    ("Need Attention", "At Risk", 30),
    ("Cannot Lose Them", "Lost", 60),
    ("At Risk", "Lost", 30),
    ("Hibernating", "Lost", 90),
    ("Lost", None, None),
)

# What a segment's scores say about its customers.
DESCRIPTIONS = {
    "Champions": "All three scores are 4 or 5.",
    "Loyal Customers": "All three scores are at least 3, and one of them is just 3.",
    "New Customers": "Latest purchase among the newest two fifths, with few orders so far.",
    "Potential Loyalists": "Not long since the latest purchase; order count and spend above the lowest fifth.",
    "Promising": "Not long since the latest purchase; order count and spend in the lower two fifths.",
    "Need Attention": "Order count and spend score 3 or more, but recency has dropped to 2.",
    "Cannot Lose Them": "Order count and spend score 4 or 5, while recency is 1 or 2.",
    "At Risk": "Recency is 1 or 2; order count and spend are above the lowest fifth.",
    "Hibernating": "Order count and spend score 1 or 2, and recency isn't the lowest.",
    "Lost": "Lowest recency, and order count or spend in the lowest fifth.",
}
# One step for segments whose scores leave a clear one.
ACTIONS = {
    "Champions": "Leave prices alone and ask what they would buy next.",
    "At Risk": "Remind them of what they last ordered, within the days given.",
    "Cannot Lose Them": "Have an account manager call, largest spend first.",
    "Hibernating": "Include them in the general newsletter only.",
}


def _between(score: Column, low: int, high: int) -> Column:
    if low <= 1 and high >= 5:
        return F.lit(True)
    if low == high:
        return score == low
    if low <= 1:
        return score <= high
    if high >= 5:
        return score >= low
    return score.between(low, high)


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """The first segment rule the three scores satisfy."""
    expr = None
    for name, r_lo, r_hi, f_lo, f_hi, m_lo, m_hi in SEGMENT_RULES:
        cond = _between(r, r_lo, r_hi) & _between(f, f_lo, f_hi) & _between(m, m_lo, m_hi)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_SEGMENT))


def playbook_table(spark: SparkSession) -> DataFrame:
    """The ten segments with next_segment, days_to_act, has_action, description and action."""
    rows = [
        (seg, nxt, days, seg in ACTIONS, DESCRIPTIONS[seg], ACTIONS.get(seg))
        for seg, nxt, days in DRIFT
    ]
    return spark.createDataFrame(
        rows,
        "segment string, next_segment string, days_to_act int, has_action boolean, "
        "description string, action string",
    )


def segment_playbook(scored: DataFrame) -> DataFrame:
    """Each customer with the fixed advice for its segment (a ten-row broadcast lookup)."""
    book = F.broadcast(playbook_table(scored.sparkSession))
    return scored.select("customer_id", "segment").join(book, "segment", "left").select(
        "customer_id", "segment", "next_segment", "days_to_act", "has_action", "description", "action"
    )


def segment_names_table(spark: SparkSession) -> DataFrame:
    """The ten segment names, with their rule order."""
    return spark.createDataFrame(list(enumerate(SEGMENTS, start=1)), "segment_order int, segment string")
