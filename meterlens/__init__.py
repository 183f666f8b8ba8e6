"""meterlens: a Spark-native energy audit engine for building portfolios.

Utility bills, building facts, audit settings and weather arrive as tables.
The package validates and prorates bills, fits an expected-usage baseline per
building and fuel, flags abnormal consumption, ranks recommended actions,
estimates emissions and compliance penalties, and renders KPI and report
tables.  Every step is a DataFrame-to-DataFrame function so that Catalyst plans
the whole audit as one job graph.
"""

from meterlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
