import re

import pytest
from pyspark.sql import functions as F

from civicflow.functions.porter import stem
from civicflow.operators import intake, stored_index, text as ops
from civicflow.plans import text as jobs
from civicflow.session import scratch_path
from civicflow.sources import read_table

# Pairs from Porter's paper and its standard vocabulary.
STEMS = [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"), ("motoring", "motor"),
    ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
    ("tanned", "tan"), ("falling", "fall"), ("hissing", "hiss"), ("fizzed", "fizz"), ("failing", "fail"),
    ("filing", "file"), ("happy", "happi"), ("sky", "sky"), ("relational", "relat"), ("conditional", "condit"),
    ("rational", "ration"), ("valenci", "valenc"), ("digitizer", "digit"), ("conformabli", "conform"),
    ("radicalli", "radic"), ("differentli", "differ"), ("vileli", "vile"), ("analogousli", "analog"),
    ("vietnamization", "vietnam"), ("predication", "predic"), ("operator", "oper"), ("feudalism", "feudal"),
    ("decisiveness", "decis"), ("hopefulness", "hope"), ("callousness", "callous"), ("formaliti", "formal"),
    ("sensitiviti", "sensit"), ("sensibiliti", "sensibl"), ("triplicate", "triplic"), ("formative", "form"),
    ("formalize", "formal"), ("electriciti", "electr"), ("electrical", "electr"), ("hopeful", "hope"),
    ("goodness", "good"), ("revival", "reviv"), ("allowance", "allow"), ("inference", "infer"),
    ("airliner", "airlin"), ("gyroscopic", "gyroscop"), ("adjustable", "adjust"), ("defensible", "defens"),
    ("irritant", "irrit"), ("replacement", "replac"), ("adjustment", "adjust"), ("dependent", "depend"),
    ("adoption", "adopt"), ("homologou", "homolog"), ("communism", "commun"), ("activate", "activ"),
    ("angulariti", "angular"), ("homologous", "homolog"), ("effective", "effect"), ("bowdlerize", "bowdler"),
    ("probate", "probat"), ("rate", "rate"), ("cease", "ceas"), ("controll", "control"), ("roll", "roll"),
    ("generalizations", "gener"), ("oscillators", "oscil"), ("potholes", "pothol"), ("flooding", "flood"),
]


@pytest.mark.parametrize("word,want", STEMS)
def test_porter_vectors(word, want):
    assert stem(word) == want


def _brute(reports, query):
    stops = set(ops.english_stop_words())
    terms = ops.query_terms(query)
    out = {}
    for r in reports:
        fields = []
        for f in ("description", "address"):
            words = re.findall(r"[^\W_]+", (getattr(r, f) or "").lower())
            have = {stem(w) for w in words if w not in stops}
            if all(t in have for t in terms):
                fields.append(f)
        if fields:
            out[r.id] = fields
    return out


def test_search_matches_brute_force(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        reports = read_table(spark, d, "reports").collect()
        got = {r.id: list(r.fields) for r in jobs.report_search(spark, d).collect()}
        assert got == _brute(reports, jobs.SEARCH_QUERY)
        got2 = {r.id: list(r.fields) for r in ops.search(jobs.report_terms(spark, d), "Main ROAD").collect()}
        assert got2 == _brute(reports, "Main ROAD")


def test_index_positions(spark):
    # Made-up text: stop words keep their positions, NULL is empty.
    df = spark.createDataFrame([("a", "The pipes burst, the PIPES!", None)], "id string, description string, address string")
    got = sorted((r.field, r.term, list(r.positions)) for r in ops.text_index(df).collect())
    assert got == [("description", "burst", [3]), ("description", "pipe", [2, 5])]


def test_stored_index_is_kept_current(spark, odd_dir):
    reports = read_table(spark, odd_dir, "reports")
    index = stored_index.open_index(spark, scratch_path(spark, "t-index"))
    assert stored_index.search(index, jobs.SEARCH_QUERY).count() == 0
    assert stored_index.update_index(index, reports) == reports.count()
    assert stored_index.update_index(index, reports) == 0 and index.version() == 1

    # Some reports get another text and come in with new ones; the rest is not given again.
    edited = F.when(F.xxhash64("id") % 2 == 0, F.lit("burst pipe, burst again")).otherwise(F.lit("fixed"))
    changed = reports.filter(F.xxhash64("id") % 5 == 0).withColumn("description", edited)
    added = intake.to_reports(intake.intake(read_table(spark, odd_dir, "submissions")))
    stored_index.update_index(index, changed.unionByName(added))
    now = reports.join(changed, "id", "left_anti").select(*reports.columns).unionByName(changed).unionByName(added).collect()
    for compacted in (False, True):
        for query in (jobs.SEARCH_QUERY, "again", "the", "Main ROAD"):
            want = _brute(now, query) if ops.query_terms(query) else {}
            assert {r.id: list(r.fields) for r in stored_index.search(index, query).collect()} == want
        if not compacted:
            assert stored_index.compact_index(index, 1) > 0


def test_search_reads_only_its_terms(spark, odd_dir):
    index = stored_index.open_index(spark, scratch_path(spark, "t-pruned"))
    stored_index.update_index(index, read_table(spark, odd_dir, "reports"))
    found = stored_index.postings(index, ["burst", "pipe"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in plan and "In(term, [burst,pipe])" in plan.replace(", pipe", ",pipe")
    held = index.read("postings").filter(F.col("term").isin("burst", "pipe")).select(F.input_file_name()).distinct().collect()
    assert len({f[0].split("part=")[1].split("/")[0] for f in held}) <= 2
