from retailpulse.llm import quality_rules
from tests.llm.helpers import by_id, documents


def test_a_few_hundred_good_labels_are_enough(spark):
    clean = "some words of a clean text that goes on and on"
    junk = ["some # words $ of % junk & text * that | goes < on > and", " ".join(w * 6 for w in clean.split())]
    df = documents(spark, [clean + f" {k}" for k in range(250)] + [junk[k % 2] + f" {k}" for k in range(40)], "lang")
    judged = by_id(quality_rules.judge_documents(df, df.selectExpr("doc_id", "int(doc_id < 250) as quality")))
    assert all(row["kept"] == (k < 250) for k, row in judged.items())


def test_each_step_is_at_least_as_strict_as_the_one_before():
    steps = quality_rules.joint_cutoffs()
    assert all(b[rule] <= a[rule] for a, b in zip(steps, steps[1:]) for rule in quality_rules.CUTOFFS)
