"""wafermill: Spark jobs for wafer parametric test data.

Loads device (DUT) catalogs, test-item catalogs with limits and per-die
measurements from header-driven comma-separated files into project-scoped
tables, keeps per-wafer and per-lot counts current, and answers analytic
questions over the stored readings. Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["errors", "schemas"]
