"""kpilens: KPI time-series analysis for repeated network experiments on Spark.

Measurement tables (one row per recorded point) are bucketed in time, cleaned of
outliers, aligned, and turned into per-iteration statistics, correlation
matrices, feature selections and regression models.  Every step is a function
from DataFrame to DataFrame, so one job handles all experiments at once.
"""

from kpilens.session import build_session, output_dir, scratch_dir

__all__ = ["build_session", "output_dir", "scratch_dir"]
