"""cartwheel: clickstream analytics for an online shop, written as Spark jobs.

The library reads a log of product views, cart additions and purchases and turns it into
audits, feature tables, user segments and recommendations.  Every operator is a function
from DataFrames to a DataFrame, so Catalyst sees the whole plan; the few jobs that must
write tables or keep streaming state say so in their docstrings.

Layout:

- ``sources``: the event schema, Parquet and CSV readers, the landing-file parser, sampling.
- ``functions``: small column expressions shared by the operators.
- ``operators``: cleaning, profiling, features, interactions, factor models, similarity,
  recommendation and segmentation.
- ``plans``: runnable jobs that take ``(spark, data_dir)`` and read the shop tables there.
- ``streaming``: Structured Streaming versions of the incremental tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
