"""Keeping the order fact, monthly KPIs and payment totals current as raw rows stream in."""
