"""memberlens: user-behaviour analytics for a membership site, on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   - readers and writers for CSV, text, whole files and JDBC databases.
* ``functions`` - column expressions (tokenizers, line parsers) that stay inside the JVM.
* ``operators`` - reusable relational, ranking, statistical, text-feature and model operators.
* ``plans``     - end-to-end jobs (reports, statistics, learned models, topic discovery),
                  each also exposed as a query over a folder of Parquet tables.
* ``streaming`` - Structured Streaming jobs over a live line stream.
"""

from memberlens.session import build_session, checkpoint_dir, scratch_path

__all__ = ["build_session", "checkpoint_dir", "scratch_path"]
