"""ledgerloom: a Spark-native load and reporting engine for subscription billing extracts.

The package reads raw transaction, customer and catalog extracts, types and cleans
them, builds a keyed star schema (``fct_transaction``, ``dim_user``, ``dim_product``)
and answers revenue, product and data-quality questions over it. Every step is a
function from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst can prune, push down and parallelise the work.

Subpackages:

- ``functions``: column expressions (null tokens, mixed timestamps, amounts, labels).
- ``sources``: readers for the extracts, delimited files and JDBC.
- ``operators``: reusable relational building blocks (ordered dedup, latest value per
  key, key checks, skew-safe lookups, connected components).
- ``plans``: the star-schema build, reports, audits, raw-file loading and
  incremental merges.
- ``streaming``: Structured Streaming versions of the fact load and running reports.
"""

__version__ = "0.1.0"
