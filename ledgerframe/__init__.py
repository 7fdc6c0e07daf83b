"""ledgerframe: Spark jobs for a retail bank's ledger and a staff and project register.

Entry points taking ``(spark, base_dir)`` live in ``ledgerframe.jobs`` and
``ledgerframe.streaming.jobs``; the DataFrame-level logic in
``ledgerframe.plans``; reusable operators in ``ledgerframe.operators``.
"""

__version__ = "0.1.0"
