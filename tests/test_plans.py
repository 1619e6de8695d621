"""Plan checks: pruned scans, pushed filters, no row-at-a-time Python."""

from __future__ import annotations

from wagespark.plans import describe, loading, models, preparation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_at_a_time_python(spark, sf_small):
    for job in (loading.current_person_records, preparation.merge_summary,
                describe.informality_by_department_month, models.returns_by_month):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(loading.person_key_variants(spark, sf_small))
    assert "ReadSchema: struct<secuencia_p:int,secuencia_encuesta:int,survey_month:string>" \
        in plan


def test_filters_reach_the_scan(spark, sf_small):
    df = describe.experience_profile_by_sex(spark, sf_small)
    assert "PushedFilters: [IsNotNull(experience), LessThanOrEqual(experience,40.0)]" \
        in _plan(df)
