import json
import os

import pytest
from pyspark.sql import functions as F

from civicflow.functions import severity as sev
from civicflow.functions.jsonfn import with_strict_object
from civicflow.operators import verification as ops
from civicflow.plans import verification as jobs
from tests.compare import assert_rows_equal, assert_same, duck, rows_of

CASES = [
    (jobs.box_summary, jobs.BOX_SUMMARY_SQL, "detected_objects"),
    (jobs.image_verdicts, jobs.IMAGE_VERDICTS_SQL, None),
    (jobs.keyword_severity, jobs.KEYWORD_SEVERITY_SQL, None),
    (jobs.reply_severity, jobs.REPLY_SEVERITY_SQL, "key_factors"),
    (jobs.pending_verdicts, jobs.PENDING_VERDICTS_SQL, None),
    (jobs.reusable_verdicts, jobs.REUSABLE_VERDICTS_SQL, None),
    (jobs.verdict_counts, jobs.VERDICT_COUNTS_SQL, None),
    (jobs.model_counters, jobs.MODEL_COUNTERS_SQL, None),
]


def _parsed(pdf, col):
    if col:
        pdf[col] = pdf[col].map(lambda s: None if s is None else json.dumps(json.loads(s), sort_keys=True))
    return pdf


@pytest.mark.parametrize("job,sql,json_col", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql, json_col):
    for d in (sf001, odd_dir):
        got = _parsed(job(spark, d).toPandas(), json_col)
        want = _parsed(duck(sql, d), json_col)
        assert list(got.columns) == list(want.columns)
        cols = list(got.columns)
        assert_rows_equal(rows_of(got, cols), rows_of(want, cols))


def _dets(spark, rows):
    return spark.createDataFrame(
        [(r, i, 0.0, 0.0, 1.0, 1.0, c, k) for r, i, k, c in rows],
        "report_id string, det_idx int, x1 double, y1 double, x2 double, y2 double, confidence double, class_id int",
    )


def test_detection_verdict_vectors(spark):
    dets = _dets(spark, [
        ("b", 0, 0, 0.60), ("c", 0, 2, 0.80), ("d", 0, 0, 0.70), ("d", 1, 3, 0.90),
        ("e", 0, 4, 0.80), ("e", 1, 0, 0.80), ("f", 0, 6, 0.99), ("f", 1, 0, 0.65),
    ])
    reports = spark.createDataFrame(
        [("a", "pothole"), ("b", "pothole"), ("c", "burst_pipe"), ("d", "pothole"), ("e", "pothole"), ("f", "pothole")],
        "id string, category string",
    )
    got = {r.report_id: r for r in ops.vision_verdict(reports, ops.summarize_detections(dets)).collect()}
    assert (got["a"].valid, got["a"].confidence, got["a"].primary_issue) == (False, 0.0, "none")
    assert got["a"].reason == "No infrastructure issue detected with sufficient confidence (max: 0.00)"
    assert got["b"].valid and got["c"].valid
    assert got["d"].reason == "Detected illegal_dumping but expected pothole"
    assert got["e"].reason == "Detected broken_manhole but expected pothole"
    assert got["f"].valid and got["f"].confidence == 0.65 and got["f"].detection_count == 1
    assert json.loads(got["f"].detected_objects) == [{"class": "pothole", "confidence": 0.65, "bbox": [0.0, 0.0, 1.0, 1.0]}]


def test_rule_severity_vectors(spark):
    rows = [
        ("Two wheels fit into this hole", "pothole", 3, 0.6),
        ("EMERGENCY: lane blocked", "pothole", 4, 0.7),
        ("Small but dangerous hole", "pothole", 2, 0.7),
        ("Minor cosmetic crack", "burst_pipe", 4, 0.7),
        ("Water keeps rising", "flooding", 4, 0.6),
        ("EMERGENCY: lane blocked", "illegal_dumping", 3, 0.7),
        (None, "pothole", 3, 0.6),
        ("the smallest dent", "pothole", 2, 0.7),
    ]
    df = spark.createDataFrame([(d, c) for d, c, _, _ in rows], "description string, category string")
    got = [(r.s.score, r.s.confidence) for r in df.select(sev.rule_score(F.col("description"), F.col("category")).alias("s")).collect()]
    assert got == [(s, c) for _, _, s, c in rows]


def test_reply_parsing_vectors(spark):
    # Made-up model replies, well formed and not.
    ok = '{"score": 4, "confidence": 0.5, "reason": "deep", "key_factors": ["traffic", "é"]}'
    rows = [
        (ok, True), ("  " + ok + "\n", True), ('{"score": 4.0, "confidence": 0.5, "reason": "r", "key_factors": []}', False),
        ('{"score": "4", "confidence": 0.5, "reason": "r", "key_factors": []}', False),
        ('{"score": 6, "confidence": 0.5, "reason": "r", "key_factors": []}', False),
        ('{"score": 2, "confidence": 1, "reason": "r", "key_factors": []}', True),
        ('{"score": 2, "confidence": 0.5, "reason": "r", "key_factors": ["a", 1]}', False),
        ('{"score": 2, "confidence": 0.5, "reason": "r"}', False),
        (ok + " thanks", False), (ok + ok, False), ("```json\n" + ok + "\n```", False),
        ('{"score": 2, "confidence": 0.5, "reason": "r", "key_', False), (None, False),
    ]
    df = spark.createDataFrame([(r,) for r, _ in rows], "raw string")
    parsed = with_strict_object(df, "raw", "v").select(sev.parse_reply(F.col("v")).alias("p"))
    got = [r.p is not None for r in parsed.collect()]
    assert got == [u for _, u in rows]
    first = parsed.first().p
    assert json.loads(first.key_factors) == ["traffic", "é"] and first.score == 4


def test_key_factors_holding_null_make_a_reply_unusable(spark):
    # Made-up model replies.
    factors = {'["a"]': "model", "[]": "model", '["a", null]': "rules", "[null]": "rules"}
    rows = [(f'{{"score": 2, "confidence": 0.5, "reason": "r", "key_factors": {f}}}', "d", "pothole") for f in factors]
    got = sev.with_severity(spark.createDataFrame(rows, "raw string, description string, category string"))
    assert [r.severity.source for r in got.collect()] == list(factors.values())


def test_waiting_prompts_match_sql(spark, odd_dir, sf001):
    for d in (odd_dir, sf001):
        assert_same(jobs.waiting_prompts(spark, d), jobs.WAITING_PROMPTS_SQL, d)
