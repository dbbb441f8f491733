"""Questions on replacing one score by the other, against plain Python versions on invented rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelens.plans import analysis, reference_sql, score_choice
from tests import builders
from tests.compare import diff_summary, duck, rows_of_duck, rows_of_spark, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["seller_divergence_mix", "score_switch_swap_sets", "auc_difference_test"])
def test_query_matches_reference_sql(spark, folder, name):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(score_choice, name)(spark, tables_dir)
    cols, expected = rows_of_duck(duck(tables_dir), reference_sql.statement(name))
    assert df.columns == cols
    got = rows_of_spark(df)
    assert same_rows(got, expected), diff_summary(got, expected)


def test_quarters_share_the_whole_test_set(spark, sf0001):
    """Each model's AUC equals that of ranking the same number of test rows; totals equal the split's."""
    found = score_choice.quarterly_test_auc(spark, sf0001).toPandas()
    split = analysis.stratified_split(spark, sf0001).agg(
        F.expr("count(*)"), F.expr("count_if(is_test)"), F.expr("count_if(is_test and is_delinquent = 1)")
    )
    assert tuple(found[["cohort_rows", "test_rows", "test_delinquent"]].sum()) == tuple(split.first())
    assert found["acquisition_quarter"].is_unique
    both = (found["test_delinquent"] > 0) & (found["test_delinquent"] < found["test_rows"])
    assert (found["fico_auc"].notna() == both).all() and found["vs4_auc"].dropna().between(0, 1).all()


def test_empty_cohort_gives_defined_results(spark):
    none = spark.createDataFrame([], "fico_score int, vs4_trimerge int, is_delinquent int, weight long")
    row = score_choice.auc_difference(none).first()
    assert (row.delinquent, row.current, row.fico_auc, row.standard_error, row.z) == (0, 0, None, None, None)
    assert score_choice.swap_sets(none).count() == 0


def test_later_delinquency_ranks_current_loans(spark):
    rng = np.random.default_rng(2)
    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    ids = range(60)
    fico, vs4 = rng.integers(600, 640, (2, 60)).tolist()
    late = [i % 4 == 0 for i in ids]
    loans = builders.loans(spark, [{"loan_identifier": i, "delinquency_status": "01" if i % 10 == 9 else " 0"} for i in ids])
    rows = [{"loan_identifier": i, "reporting_period": july, "delinquency_status": "02" if late[i] else "00"} for i in ids if i != 5]
    # Repeated rows, rows of the same month and unusable statuses change nothing.
    rows += rows[:7] + [{"loan_identifier": 1, "reporting_period": june, "delinquency_status": "05"}]
    rows += [{"loan_identifier": 2, "reporting_period": july, "delinquency_status": "XX"}]
    scored = spark.createDataFrame([(str(i), fico[i], vs4[i]) for i in ids], "loan_identifier string, fico_score int, vs4_trimerge int")
    found = {r.score: r for r in score_choice.future_delinquency(scored, loans, builders.loans(spark, rows)).collect()}
    kept = [i for i in ids if i % 10 != 9 and i != 5]
    for name, values in (("fico_score", fico), ("vs4_trimerge", vs4)):
        bad, good = [values[i] for i in kept if late[i]], [values[i] for i in kept if not late[i]]
        auc = np.mean([[(b < g) + (b == g) / 2 for g in good] for b in bad])
        assert (found[name].loans, found[name].newly_delinquent) == (len(kept), len(bad))
        assert found[name].auc == pytest.approx(auc)
