"""How often audits and checks read the raw tables."""

import os
import re

from martlet.plans import reports


def _scans(df, column: str) -> int:
    """Reads of the tables that hold ``column``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum(re.search(rf"\b{column}#", line) is not None for line in plan.splitlines() if "Relation [" in line)


def test_the_audit_reads_tables_once_for_measures_and_once_per_key(spark, data_root):
    audit = reports.raw_data_audit(spark, os.path.join(data_root, "sf0.001"))
    reads = {column: _scans(audit, column) for column in
             ("order_status", "order_item_id", "payment_value", "customer_city", "product_weight_g")}
    # Items have three keys: their own, their order's and their product's.
    assert reads == {"order_status": 2, "order_item_id": 4, "payment_value": 2, "customer_city": 1, "product_weight_g": 1}


def test_checks_build_each_fact_once(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    for report in (reports.mart_checks, reports.constraint_violations, reports.fact_gate_report):
        # Payments are part of the order fact only.
        assert _scans(report(spark, root), "payment_value") <= 1
