"""The command line lists the reports and runs one."""

import os

from martlet.__main__ import main, report_names


def test_list_and_report(spark, data_root, capsys, scratch):
    names = report_names()
    assert "monthly_kpi_cards" in names and "order_fact" in names
    main(["list"])
    assert "rfm_scores" in capsys.readouterr().out
    root = os.path.join(data_root, "sf0.001")
    main(["report", "kpi_cards_total", "--root", root])
    out = capsys.readouterr().out
    assert "revenue" in out and "on_time_rate" in out
    target = os.path.join(scratch, "kpis")
    main(["report", "monthly_kpi_cards", "--root", root, "--out", target, "--format", "csv"])
    assert any(f.endswith(".csv") for f in os.listdir(target))
