"""The study suite runs every study in order and reports each outcome."""

from __future__ import annotations

from hallmark.session import work_dir


def test_suite_reports_each_study_and_goes_on_after_a_failure(spark, root, monkeypatch):
    from hallmark.plans import studies

    def broken(spark_, root_, out_):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(studies, "SUITE", [("inventory_analysis", broken),
                                           ("pricing_analysis", studies.pricing_analysis)])
    outcomes, ok = studies.run_suite(spark, root, work_dir(spark, "suite-test"))
    assert outcomes == [("inventory_analysis", 1, False), ("pricing_analysis", 2, True)]
    assert ok is False
